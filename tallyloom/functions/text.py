"""UTF-8 decoding and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only word delimiters are space, tab, line feed, carriage return and form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"

# Matches the parts of a word between whitespace characters that are not word delimiters: Unicode
# spaces, vertical tab, the information separators and the next-line character.
_NON_WHITESPACE_PATTERN = r"[^\p{Z}\x0B\x1C-\x1F\x85]+"

# Matches from the first letter or combining mark in a word to the last.
_WORD_CORE_PATTERN = r"(?s)[\p{L}\p{M}](?:.*[\p{L}\p{M}])?"


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing each maximal ill-formed subpart with U+FFFD. Never fails."""
    return F.make_valid_utf8(data.cast("string"))


def is_utf8(data: Column) -> Column:
    """Check whether the bytes are valid UTF-8. Null input returns null."""
    return F.is_valid_utf8(data.cast("string"))


def words(text: Column) -> Column:
    """Tokenize text into words, in order and without normalization. Null input returns null.

    Explode this expression directly rather than a column that holds it. For a column, Spark infers
    a non-empty array filter, which tokenizes every text a second time.
    """
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def has_words(text: Column) -> Column:
    """Check whether the text contains at least one word. Null input returns null."""
    return text.rlike(WORD_PATTERN)


def is_word(text: Column) -> Column:
    """Check whether the text is exactly one word: non-empty, with no delimiters."""
    return text.rlike(rf"\A{WORD_PATTERN}\z")


def fold(word: Column) -> Column:
    """Lowercase a word and strip surrounding digits and punctuation. The result may be empty."""
    return F.regexp_extract(F.lower(word), _WORD_CORE_PATTERN, 0)


def split_on_unicode_whitespace(word: Column) -> Column:
    """Split ``word`` on whitespace that is not a word delimiter, such as a no-break space."""
    return F.regexp_extract_all(word, F.lit(_NON_WHITESPACE_PATTERN), 0)


def adjacent_pairs(items: Column) -> Column:
    """Pair each array element with the next, returning an array of two-field structs."""
    n_pairs = F.greatest(F.size(items) - 1, F.lit(0))
    return F.arrays_zip(F.slice(items, 1, n_pairs), F.slice(items, 2, n_pairs))
