"""Strict parsing and lossless editing of schemaless JSON payloads, inside the JVM.

``from_json`` alone is too permissive for payloads without a declared schema: it ignores text
after the first value and does not distinguish the number ``7`` from the string ``"7"``. Two
small rewrites before parsing fix both problems:

* every string is prefixed with a tag, so the first character of a field identifies its JSON type;
* the value is wrapped in an array, followed by an untagged sentinel. No payload can forge the
  sentinel, so it is the second element only if the payload was exactly one JSON value.

In this module, a *field* is a value in this tagged form. Read it with :func:`as_string`, :func:`as_integer`,
:func:`as_elements`, :func:`subfield` or :func:`json_type`.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_size,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from weirline.records import CATEGORY_FIELD, MESSAGE_FIELD

_STRING_TAG = "'"
_SENTINEL_FIELD = "seal"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# Two parser limits are not configurable. Input that exceeds them is fully validated but only partly read:
# containers beyond the maximum depth are read as null, and field names are truncated to the maximum length.
_MAX_PARSE_DEPTH = 900
_MAX_FIELD_NAME_LENGTH = 24_000

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_BODY_PATTERN}"'
# A possibly unterminated string. Matching all of it avoids rescanning from each escaped quote.
_OPEN_STRING_PATTERN = f"{_STRING_PATTERN}?"
_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'

# Matches `encode` output that needs no escaping. Most payloads take this fast path and skip the parser.
_PLAIN_PAYLOAD_PATTERN = rf'\A\{{"{CATEGORY_FIELD}":{_PLAIN_STRING_PATTERN},"{MESSAGE_FIELD}":{_PLAIN_STRING_PATTERN}\}}\z'
_PLAIN_CLOSING_QUOTE_INDEX = {CATEGORY_FIELD: 4, MESSAGE_FIELD: 8}


def encode(category: Column, message: Column) -> Column:
    """Serialize the compact payload ``{"category":...,"value":...}``. Nulls are written as JSON null."""
    return _to_json_object(category.alias(CATEGORY_FIELD), message.alias(MESSAGE_FIELD))


def read_fields(value: Column, *names: str) -> Column:
    """Return a struct of the named top-level fields, or null unless ``value`` is exactly one JSON object.

    A field is null if it is missing or JSON null. For duplicate names, the last occurrence is used.
    """
    fast_path = struct(
        *(_extract_plain_field(value, name).alias(name) for name in names)
    )
    parsed = _parse_object(
        value,
        _string_schema(*(_STRING_TAG + name for name in names), _SENTINEL_FIELD),
        lambda obj: struct(*(obj[_STRING_TAG + name].alias(name) for name in names)),
    )
    return when(value.rlike(_PLAIN_PAYLOAD_PATTERN), fast_path).otherwise(parsed)


def all_fields(value: Column) -> Column:
    """Return each distinct top-level field as ``struct<name, field>``, or null unless ``value`` is a JSON object."""

    def make_entry(name: Column, field: Column) -> Column:
        return struct(name.alias("name"), field.alias("field"))

    fast_path = array(
        *(
            make_entry(lit(name), _extract_plain_field(value, name))
            for name in _PLAIN_CLOSING_QUOTE_INDEX
        )
    )
    members = _bind(_parse_members(value), _deduplicate_members)
    parsed = transform(
        members, lambda member: make_entry(as_string(member["key"]), member["value"])
    )
    return when(value.rlike(_PLAIN_PAYLOAD_PATTERN), fast_path).otherwise(parsed)


def is_json(value: Column) -> Column:
    """Return whether ``value`` is exactly one valid RFC 8259 JSON value of any type."""
    return array_size(_parse_members(concat(lit('{"":'), value, lit("}")))).eqNullSafe(
        1
    )


def as_string(field: Column) -> Column:
    """Return the unescaped text of a JSON string, or null for any other type."""
    return when(field.startswith(_STRING_TAG), substr(field, lit(2)))


def as_integer(field: Column) -> Column:
    """Return the value of an integer literal that fits in 64 bits, or null for anything else."""
    return field.try_cast("bigint")


def as_elements(field: Column) -> Column:
    """Return the elements of a JSON array as tagged fields, or null for any other type."""
    return when(field.startswith("["), from_json(field, ArrayType(StringType())))


def subfield(field: Column, name: str) -> Column:
    """Return the field ``name`` of a nested JSON object, or null if ``field`` is not an object."""
    return when(
        field.startswith("{"),
        from_json(field, _string_schema(_STRING_TAG + name))[_STRING_TAG + name],
    )


def json_type(field: Column) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return (
        when(field.isNull(), "null")
        .when(field.startswith(_STRING_TAG), "string")
        .when(field.startswith("{"), "object")
        .when(field.startswith("["), "array")
        .when(field.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def put_field(value: Column, name: str, content: Column) -> Column:
    """Minify the JSON object ``value`` and set its top-level field ``name`` to ``content``.

    The text is edited rather than parsed and reserialized, so all other fields keep their exact
    values, including numbers that no Spark type can represent.
    """
    new_member = substr(_to_json_object(content.alias(name)), lit(2))
    name_pattern = _name_pattern(name)

    def strip_braces(minified: Column) -> Column:
        return substring(minified.cast("binary"), 2, octet_length(minified) - 2).cast(
            "string"
        )

    def get_other_members(minified: Column) -> Column:
        remaining_members = _without_member(strip_braces(minified), name_pattern)
        return when(minified.rlike(name_pattern), remaining_members).when(
            minified != "{}", strip_braces(minified)
        )

    other_members = _bind(
        regexp_replace(value, rf"({_STRING_PATTERN})|[ \t\r\n]++", "$1"),
        get_other_members,
    )
    if name not in _PLAIN_CLOSING_QUOTE_INDEX:
        other_members = when(
            value.rlike(_PLAIN_PAYLOAD_PATTERN), strip_braces(value)
        ).otherwise(other_members)
    return when(
        value.isNotNull(), concat(lit("{"), concat_ws(",", other_members, new_member))
    )


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _to_json_object(*members: Column) -> Column:
    return to_json(struct(*members), {"ignoreNullFields": "false"})


def _extract_plain_field(value: Column, name: str) -> Column:
    if name not in _PLAIN_CLOSING_QUOTE_INDEX:
        return lit(None).cast("string")
    return concat(
        lit(_STRING_TAG),
        substring_index(
            substring_index(value, '"', _PLAIN_CLOSING_QUOTE_INDEX[name]), '"', -1
        ),
    )


def _parse_object(
    value: Column, shape: DataType, func: Callable[[Column], Column]
) -> Column:
    """Parse ``value`` with schema ``shape`` and apply ``func``. Return null unless it is exactly one JSON object."""
    tagged = regexp_replace(value, f'"({_STRING_BODY_PATTERN}"?)', f'"{_STRING_TAG}$1')
    is_short = octet_length(value) <= 2 * _MAX_PARSE_DEPTH
    prefix = when(is_short, concat(lit('{"items":['), tagged)).otherwise(
        _long_input_prefix(tagged)
    )
    wrapped = concat(prefix, lit(f',{{"{_SENTINEL_FIELD}":1}}]}}'))
    schema = StructType(
        [StructField("items", ArrayType(shape)), StructField("damage", StringType())]
    )

    def unwrap(parsed: Column) -> Column:
        obj = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        return when(
            parsed["damage"].isNull()
            & obj.isNotNull()
            & sentinel[_SENTINEL_FIELD].isNotNull(),
            func(obj),
        )

    return _bind(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def _long_input_prefix(tagged: Column) -> Column:
    """Build the wrapper JSON up to the sentinel for input that may exceed the parser's limits.

    If the input is nested too deeply, its full text is prepended in a field that the parser validates and skips.
    """
    long_name_pattern = rf'("{_CHARACTER_PATTERN}{{{_MAX_FIELD_NAME_LENGTH}}}+){_CHARACTER_PATTERN}++(")(?=\s*:)|({_OPEN_STRING_PATTERN})'

    def build_prefix(text: Column) -> Column:
        pieces = regexp_extract_all(
            text, lit(rf"(?:\A|[\[\]{{}}])(?:{_OPEN_STRING_PATTERN}|[^\[\]{{}}])*+"), 0
        )
        is_too_deep = aggregate(pieces, lit(0), _capped_depth_after) > _MAX_PARSE_DEPTH
        pruned_prefix = concat(
            lit('{"whole":'), text, lit(',"items":['), _prune_deep_nesting(pieces)
        )
        return when(is_too_deep, pruned_prefix).otherwise(
            concat(lit('{"items":['), text)
        )

    return _bind(
        concat(lit(" "), regexp_replace(tagged, long_name_pattern, "$1$2$3")),
        build_prefix,
    )


def _depth_after(depth: Column, piece: Column) -> Column:
    """Return the nesting depth after ``piece``, which is a bracket plus the text up to the next bracket."""
    return depth + when(piece.rlike(r"\A[\[{]"), 1).when(
        piece.rlike(r"\A[\]}]"), -1
    ).otherwise(0)


def _capped_depth_after(depth: Column, piece: Column) -> Column:
    return when(depth > _MAX_PARSE_DEPTH, depth).otherwise(_depth_after(depth, piece))


def _prune_deep_nesting(pieces: Column) -> Column:
    def merge_piece(acc: Column, piece: Column) -> Column:
        prev_depth = acc["depth"]
        next_depth = _depth_after(acc["depth"], piece)
        null_replacement = concat(lit("null "), substr(piece, lit(2)))
        output = (
            when(next_depth > _MAX_PARSE_DEPTH, "")
            .when(prev_depth > _MAX_PARSE_DEPTH, null_replacement)
            .otherwise(piece)
        )
        return struct(
            concat(acc["kept"], output).alias("kept"), next_depth.alias("depth")
        )

    return aggregate(
        pieces, struct(lit("").alias("kept"), lit(0).alias("depth")), merge_piece
    )["kept"]


def _parse_members(value: Column) -> Column:
    """Return an object's tagged names and fields in source order, including duplicate names."""
    return _parse_object(value, MapType(StringType(), StringType()), map_entries)


def _deduplicate_members(members: Column) -> Column:
    names = members["key"]
    last_occurrences = F.filter(
        members,
        lambda member, i: ~array_contains(
            F.slice(names, i + 2, size(names)), member["key"]
        ),
    )
    return when(size(array_distinct(names)) == size(names), members).otherwise(
        last_occurrences
    )


def _name_pattern(name: str) -> str:
    """Build a regex that matches ``"name":``, allowing a Unicode escape for any character of the name."""
    if not re.fullmatch(r"[\w .-]+", name, re.ASCII):
        raise ValueError(
            f"a field to set is named with ASCII letters, digits and '_ .-', not {name!r}"
        )
    return (
        '"'
        + "".join(rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in name)
        + '":'
    )


def _without_member(members: Column, name_pattern: str) -> Column:
    """Remove top-level members matching ``name_pattern`` from minified member text. Return null if none remain.

    The text is split on commas outside strings. A piece at nesting depth 0 starts a member,
    and nested pieces are kept or dropped along with their parent member.
    """

    def make_state(output: Column, depth: Column, should_drop: Column) -> Column:
        return struct(
            output.alias("kept"), depth.alias("depth"), should_drop.alias("dropping")
        )

    def merge_piece(acc: Column, piece: Column) -> Column:
        should_drop = when(
            acc["depth"] == 0, piece.rlike(rf"\A{name_pattern}")
        ).otherwise(acc["dropping"])
        without_strings = regexp_replace(piece, _STRING_PATTERN, "")
        depth_delta = regexp_count(without_strings, lit(r"[{\[]")) - regexp_count(
            without_strings, lit(r"[}\]]")
        )
        output = when(should_drop, acc["kept"]).otherwise(
            concat_ws(",", acc["kept"], piece)
        )
        return make_state(output, acc["depth"] + depth_delta, should_drop)

    pieces = regexp_extract_all(members, lit(f'(?:{_STRING_PATTERN}|[^",]++)++'), 0)
    return aggregate(
        pieces, make_state(lit(None).cast("string"), lit(0), lit(False)), merge_piece
    )["kept"]
