"""Parsing for ``key=value`` lines. The format has no comments, escapes or continuation lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters trimmed from keys and values: Unicode White_Space and U+180E.
_WHITESPACE_CHARS = r"\t-\r \x85\xA0\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

_FIELD_PATTERN = rf"[^={_WHITESPACE_CHARS}](?:[^=]*[^={_WHITESPACE_CHARS}])?"
_UP_TO_SECOND_FIELD_PATTERN = (
    rf"\A[={_WHITESPACE_CHARS}]*+[^=]++[={_WHITESPACE_CHARS}]++[^=]"
)

# Matches leading comment markers and non-printing control and format characters.
_IGNORED_KEY_CHARS_PATTERN = r"\A[# ]+|[\p{Cc}\p{Cf}]"


def pieces(line: Column) -> Column:
    """Split a line on ``=`` into trimmed, non-empty fields. Null input returns null."""
    return F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), 0)


def is_pair(line: Column) -> Column:
    """Check for at least two fields (see :func:`pieces`) without extracting them. Never null."""
    return F.coalesce(line.rlike(_UP_TO_SECOND_FIELD_PATTERN), F.lit(False))


def round_trip_status(key: Column, value: Column) -> Column:
    """Return ``ok`` if the pair round-trips as ``key=value``, or else the first failure reason."""

    def either_matches(pattern: str) -> Column:
        return key.rlike(pattern) | value.rlike(pattern)

    # At the start of a file, U+FEFF would be stripped as a byte-order mark.
    is_padded = either_matches(
        rf"\A[{_WHITESPACE_CHARS}]|[{_WHITESPACE_CHARS}]\z"
    ) | key.startswith("\ufeff")
    return (
        F.when(either_matches(r"\A\z") | value.isNull(), "empty")
        .when(either_matches(r"[\r\n]"), "line_break")
        .when(either_matches("="), "separator")
        .when(is_padded, "padded")
        .otherwise("ok")
    )


def normalize_key(key: Column) -> Column:
    """Lowercase a key and remove non-printing characters and any leading ``#`` or spaces."""
    return F.lower(F.regexp_replace(key, _IGNORED_KEY_CHARS_PATTERN, ""))
