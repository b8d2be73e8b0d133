"""Shared SQL fragments for the DuckDB reference queries.

The queries expect each table as a view of the same name. They follow the definitions as literally
as possible and share no code with the Spark queries, which are tested against them.
"""

# Regexes over hex-encoded UTF-8 for a well-formed character and a maximal ill-formed subpart.
_UTF8_CONTINUATION = "(?:[89AB].)"
_UTF8_CHARACTER = (
    f"[0-7].|(?:C[2-9A-F]|D.|E0[AB].|ED[89].){_UTF8_CONTINUATION}"
    f"|(?:E[1-9ABCEF]|F0[9AB].|F48.){_UTF8_CONTINUATION}{{2}}|F[1-3]{_UTF8_CONTINUATION}{{3}}"
)
_UTF8_INVALID_SUBPART = f"E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION}|(?:F0[9AB].|F48.){_UTF8_CONTINUATION}?|F[1-3]{_UTF8_CONTINUATION}{{1,2}}|.."

# The code points trimmed from keys and values: Unicode White_Space and U+180E.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def is_utf8(blob: str) -> str:
    """Build SQL that checks whether ``blob`` is valid UTF-8; null input yields null."""
    return f"regexp_full_match(hex({blob}), '(?:{_UTF8_CHARACTER})*')"


def decode_utf8_sql(blob: str) -> str:
    """Build SQL that decodes ``blob``, replacing each maximal ill-formed subpart with U+FFFD."""
    return f"""coalesce(try(decode({blob})), decode(unhex(array_to_string([
        CASE WHEN regexp_full_match(unit, '{_UTF8_CHARACTER}') THEN unit ELSE 'EFBFBD' END
        FOR unit IN regexp_extract_all(hex({blob}), '{_UTF8_CHARACTER}|{_UTF8_INVALID_SUBPART}')], ''))))"""


def tokenize_sql(text: str) -> str:
    """Build SQL that splits ``text`` into a list of words; null input yields an empty list."""
    return rf"[w FOR w IN regexp_split_to_array(coalesce({text}, ''), '[ \t\n\r\f]') IF w <> '']"


def trim_sql(text: str) -> str:
    """Build SQL that trims the same whitespace from ``text`` as the loader does."""
    whitespace = " || ".join(
        f"chr({code_point})" for code_point in _WHITESPACE_CODE_POINTS
    )
    return f"trim({text}, {whitespace})"


def normalize_word_sql(word: str) -> str:
    """Build SQL that lowercases ``word`` and strips leading and trailing non-letters."""
    return rf"regexp_replace(lower({word}), '^[^\pL\pM]+|[^\pL\pM]+$', '', 'g')"


def split_lines_sql(text_files: str) -> str:
    """Build SQL that splits ``text_files`` into lines, with ``line_no`` and ``body_hex``."""
    return f"""
    WITH spaced AS (
        SELECT file_id, file_path, modified_at, regexp_replace(
            regexp_replace(hex(content), '^EFBBBF', ''), '(..)', '\\1 ', 'g') AS bytes
        FROM {text_files}),
    split AS (
        SELECT file_id, file_path, modified_at, regexp_split_to_array(
            regexp_replace(bytes, '(0D 0A |0A |0D )$', ''), '0D 0A |0A |0D ') AS lines
        FROM spaced WHERE bytes <> '')
    SELECT file_id, file_path, modified_at, generate_subscripts(lines, 1) AS line_no,
        replace(unnest(lines), ' ', '') AS body_hex
    FROM split"""


WITH_WORDS = f"""
WITH base AS (SELECT DISTINCT line AS word FROM stopword_lines WHERE list_name = 'base'),
texts AS (
    SELECT *, {tokenize_sql("text")} AS words
    FROM (SELECT *, row_number() OVER () AS row_id, {decode_utf8_sql("body")} AS text,
            (ts AT TIME ZONE 'UTC')::DATE AS event_day
        FROM stream_events)),
tokens AS (
    SELECT row_id, event_id, ts, logged_at, event_day, sender,
        generate_subscripts(words, 1) AS pos, unnest(words) AS word
    FROM texts),
kept AS (SELECT * FROM tokens ANTI JOIN base USING (word)),
token_counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
counts AS (SELECT word, count(*) AS cnt FROM kept GROUP BY word)"""

WITH_PAIRS = f"""
WITH split AS (
    SELECT *, [piece FOR piece IN
        [{trim_sql("part")} FOR part IN string_split(line, '=')]
        IF piece <> ''] AS pieces
    FROM property_lines),
malformed AS (SELECT * FROM split WHERE line IS NULL OR len(pieces) < 2),
pairs AS (
    SELECT file_id, line_no, pieces, pieces[1] AS prop_key, pieces[2] AS prop_value
    FROM split WHERE len(pieces) >= 2),
accepted AS (SELECT * FROM property_files ANTI JOIN malformed USING (file_id)),
writes AS (SELECT * FROM pairs JOIN accepted USING (file_id)),
settings AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY file_id, prop_key ORDER BY line_no DESC) = 1),
last_writes AS (
    SELECT * FROM writes QUALIFY row_number() OVER (
        PARTITION BY prop_key ORDER BY submitted_at DESC, file_id DESC, line_no DESC) = 1)"""
