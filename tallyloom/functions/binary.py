"""Binary column helpers: line splitting and int32 encoding and decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# This charset maps bytes to characters one-to-one, so regexes can operate on raw bytes.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"

# Match a line with its CRLF, LF or CR terminator, and an optional leading UTF-8 BOM.
_LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n|\n|\r|\z)"
_OPTIONAL_BOM_PATTERN = r"(?:\A\xEF\xBB\xBF)?+"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def raw_lines(content: Column, keep_mark: bool = False) -> Column:
    """Split file content into an array of binary lines, without line terminators.

    A trailing terminator is optional and does not add an empty line. Malformed bytes are
    preserved. One leading byte-order mark (BOM) is stripped unless ``keep_mark`` is set.
    """
    pattern = r"\G" + ("" if keep_mark else _OPTIONAL_BOM_PATTERN) + _LINE_PATTERN
    lines = F.regexp_extract_all(
        F.decode(content, _BYTE_PRESERVING_CHARSET), F.lit(pattern), 1
    )
    return F.transform(lines, lambda line: F.encode(line, _BYTE_PRESERVING_CHARSET))


def int32_to_bytes(number: Column) -> Column:
    """Encode a number as four big-endian two's-complement bytes, or null on overflow."""
    low_bits = number.cast("bigint").bitwiseAND(0xFFFFFFFF)
    return F.when(
        number.between(INT32_MIN, INT32_MAX), F.unhex(F.lpad(F.hex(low_bits), 8, "0"))
    )


def int32_from_bytes(data: Column) -> Column:
    """Decode four big-endian two's-complement bytes as a bigint. Other lengths return null."""
    unsigned = F.conv(F.hex(data), 16, 10).cast("bigint")
    return F.when(F.length(data) == 4, F.shiftright(F.shiftleft(unsigned, 32), 32))
