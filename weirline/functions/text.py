"""Conversions between text and bytes, and formatting of keys and values for markers and logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    rpad,
    shiftright,
    when,
)

# The MurmurHash2 multiplier, and the seed Kafka uses to assign keys to partitions.
MURMUR2_FACTOR = 0x5BD1E995
MURMUR2_SEED = 0x9747B28C


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal malformed sequence with one U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    """Return whether the bytes are valid UTF-8. Null is treated as valid."""
    return coalesce(is_valid_utf8(data.cast("string")), lit(True))


def byte_length(data: Column | str) -> Column:
    """Return the byte length of binary data or UTF-8 text, or 0 for null."""
    return coalesce(octet_length(data), lit(0)).cast("bigint")


def add_prefix(prefix: str, text: Column | str) -> Column:
    """Prepend ``prefix`` to ``text``, rendering null text as ``null``."""
    return concat(lit(prefix), coalesce(text, lit("null")))


def murmur2(text: Column) -> Column:
    """Return the unsigned 32-bit MurmurHash2 of the text's UTF-8 bytes, using the Kafka partitioner's seed."""

    def multiply_uint32(number: Column) -> Column:
        return (number * MURMUR2_FACTOR).bitwiseAND(0xFFFFFFFF)

    def xor_shift(number: Column, bits: int) -> Column:
        return number.bitwiseXOR(shiftright(number, bits))

    def mix_block(state: Column, hex_block: Column) -> Column:
        little_endian = regexp_replace(
            rpad(hex_block, 8, "0"), "(..)(..)(..)(..)", "$4$3$2$1"
        )
        word = conv(little_endian, 16, 10).cast("bigint")
        full_block_hash = multiply_uint32(state).bitwiseXOR(
            multiply_uint32(xor_shift(multiply_uint32(word), 24))
        )
        return when(length(hex_block) == 8, full_block_hash).otherwise(
            multiply_uint32(state.bitwiseXOR(word))
        )

    hex_blocks = regexp_extract_all(F.hex(text), lit(".{1,8}"), 0)
    initial_state = byte_length(text).bitwiseXOR(MURMUR2_SEED)
    return aggregate(
        hex_blocks,
        initial_state,
        mix_block,
        lambda state: xor_shift(multiply_uint32(xor_shift(state, 13)), 15),
    )
