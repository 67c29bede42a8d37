"""Decode numbers and strings from a binary column. Byte offsets are zero-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    conv,
    decode,
    greatest,
    least,
    lit,
    regexp_replace,
    shiftright,
    try_validate_utf8,
    when,
)

from blackspot.functions.reshape import let_bind


def read_big_endian_int(data: Column, offset: Column | int, n_bytes: int) -> Column:
    """Read a big-endian integer, unsigned unless it is eight bytes wide. Return null past the end of the data."""
    return conv(F.hex(data.substr(lit(offset + 1), lit(n_bytes))), 16, -10).cast(
        "bigint"
    )


def read_little_endian_int(data: Column, offset: Column | int, n_bytes: int) -> Column:
    """Read an integer like :func:`read_big_endian_int`, but in little-endian byte order."""
    pattern = "(..)" * n_bytes
    replacement = "".join(f"${group}" for group in range(n_bytes, 0, -1))
    hex_digits = regexp_replace(
        F.hex(data.substr(lit(offset + 1), lit(n_bytes))), pattern, replacement
    )
    return conv(hex_digits, 16, -10).cast("bigint")


def read_little_endian_double(data: Column, offset: Column | int) -> Column:
    """Read a finite little-endian IEEE 754 double without loss of precision."""

    def bits_to_double(bits: Column) -> Column:
        exponent = shiftright(bits, 52).bitwiseAND(0x7FF)
        fraction = bits.bitwiseAND(2**52 - 1)
        magnitude = (fraction + least(exponent, lit(1)) * 2**52) * F.pow(
            2.0, greatest(exponent, lit(1)) - 1075
        )
        return when(bits < 0, -1).otherwise(1) * magnitude

    return let_bind(read_little_endian_int(data, offset, 8), into=bits_to_double)


def decode_text(data: Column) -> Column:
    """Decode bytes as UTF-8, falling back to Latin-1 if they are invalid."""
    return coalesce(try_validate_utf8(data.cast("string")), decode(data, "ISO-8859-1"))
