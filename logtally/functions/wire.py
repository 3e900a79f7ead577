"""Binary serialization and deserialization of record keys and values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_long(number: Column) -> Column:
    """Encode a 64-bit integer as 8 big-endian bytes in two's complement."""
    return F.unhex(F.lpad(F.hex(number.cast("bigint")), 16, "0"))


def decode_long(data: Column) -> Column:
    """Decode a 64-bit integer written by `encode_long`."""
    return F.conv(F.hex(data), 16, -10).cast("bigint")


def decode_text(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing each maximal ill-formed subpart with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def is_damaged_text(data: Column) -> Column:
    """Check whether the bytes are non-null and invalid UTF-8."""
    return data.isNotNull() & ~F.is_valid_utf8(data.cast("string"))
