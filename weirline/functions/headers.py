"""Column expressions for record headers: ordered (name, bytes) pairs that allow duplicate names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    struct,
    transform,
    try_element_at,
)

from weirline.functions.text import decode_utf8, add_prefix
from weirline.records import CAUSE_HEADER, HEADERS_TYPE


def header_count(headers: Column | str) -> Column:
    """Return the number of headers, or 0 if the array is null."""
    return coalesce(array_size(headers), lit(0))


def append_header(headers: Column | str, name: str, text: Column) -> Column:
    """Append a header with ``text`` encoded as UTF-8. Null text becomes an empty value."""
    value = coalesce(text, lit("")).cast("binary")
    header = struct(lit(name).alias("header_key"), value.alias("header_value"))
    return array_append(coalesce(headers, array().cast(HEADERS_TYPE)), header)


def without_header(headers: Column | str, name: str) -> Column:
    """Remove all headers named exactly ``name``, preserving the order of the rest."""
    return F.filter(headers, lambda header: ~header["header_key"].eqNullSafe(name))


def has_header(headers: Column | str, name: str) -> Column:
    """Return whether any header is named exactly ``name``."""
    return header_count(header_values(headers, name)) > 0


def header_values(headers: Column | str, name: str) -> Column:
    """Return the binary values of all headers named exactly ``name``, in order."""
    return F.filter(headers, lambda header: header["header_key"] == name)[
        "header_value"
    ]


def last_header_text(headers: Column | str, name: str) -> Column:
    """Decode the last header named ``name`` as UTF-8. Return null if it is missing or its value is null."""
    return decode_utf8(try_element_at(header_values(headers, name), lit(-1)))


def header_list(headers: Column | str) -> Column:
    """Format headers as comma-separated ``name=hex`` pairs, rendering null names and values as ``null``."""

    def format_header(header: Column) -> Column:
        name = header["header_key"]
        value = lower(F.hex(header["header_value"]))
        return concat(add_prefix("", name), add_prefix("=", value))

    return concat_ws(",", transform(headers, format_header))


def causes(headers: Column | str) -> Column:
    """Return a dead-letter record's failure causes, oldest first. Null values become empty strings."""
    return transform(
        header_values(headers, CAUSE_HEADER),
        lambda data: coalesce(decode_utf8(data), lit("")),
    )


def last_cause(headers: Column | str) -> Column:
    """Return a dead-letter record's latest failure cause, or null if it has none."""
    return try_element_at(causes(headers), lit(-1))
