"""Operators that turn a raw text corpus into training data.

They take a DataFrame with the columns ``doc_id`` and ``text``, and share these rules:

- Null text is treated as empty. A null ``doc_id`` is a valid id, but matches no label.
- Texts are never truncated.
- Per-document results have one row for each input row, so duplicate rows are preserved.
- Empty input produces an empty result with the usual schema.
- Extra columns never affect a result, regardless of their names. An operator that returns the input
  columns passes them through, overwriting any that share a name with one of its output columns.

Nothing else in the library imports this package.
"""
