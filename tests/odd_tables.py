"""A small set of input tables in which nearly every row is an edge case.

All content is synthetic test data, including the deliberately corrupted bytes.
"""

from pathlib import Path

import pyarrow.parquet as pq

from tallyloom.sources import dataset
from tallyloom.sources.event_log import EVENT_SCHEMA
from tests.helpers import arrow_table, at, event

BOM = b"\xef\xbb\xbf"

EVENTS = [
    event(1, "zo cat The cat\tdog\nzo\rdog\fcat"),
    *[event(2, "cat dog cat dog cat dog", at(1, 5), sender="gateway")] * 12,
    event(-3, "Zo (zo zo.[2] zo-ka ZO 007 null ... ÉCOLE école", at(2), sender=None),
    event(4, None, at(3)),
    event(5, "", at(3), sender="quiet"),
    event(6, " \t\r\n\f", at(3), sender="quiet"),
    event(7, "zo ka zo", at(4), sender="only-stop-words"),
    event(8, b"a\xe2\x82 \xfe\xff b\xed\xa0\x80 \xf0\x9f\x9a", at(5), sender="broken"),
    event(
        9,
        BOM + "cat a\vb a\xa0b a\x85 \N{REPLACEMENT CHARACTER}".encode(),
        at(5),
        sender="",
    ),
    event(
        10,
        "\N{ROCKET} \N{FULLWIDTH LATIN SMALL LETTER A} z",
        at(6),
        sender="byte-order",
    ),
    event(11, "late late late", at(6), at(6, 2, microsecond=1)),
    event(12, "punctual", at(6), at(6, 2)),
    event(13, "ahead cat", at(27, 6), at(7)),
    event(14, "cat zo dog colour color ka grey", at(9), at(16), sender="gateway"),
    event(
        15, "cat cat cat new", at(8, 24, microsecond=-1), sender="gateway", topic="pets"
    ),
    event(16, "cat cat cat new", at(9), sender="gateway", topic="pets"),
    event(17, "dog zo ka bill", at(15), topic="bills"),
    event(18, "dog zo ka bill", at(15, microsecond=-1), topic="bills"),
    event(19, "x" * 3000 + " bill " * 1500, at(23), topic="bills"),
    event(20, None, at(24), sender="no-bodies", topic="unseen"),
    event(21, "before-1970", at(-20200, 1)),
    event(2**63 - 1, "tie first", at(10), sender="later-id"),
    event(22, "tie", at(10), sender=None),
    event(23, "\xa0 zo\xa0cat\x1fcat", at(10)),
    *(event(100 + n // 2, "zo still here", at(10, n // 2)) for n in range(20)),
    *(event(200 + n, "zo", at(11), sender=None) for n in range(10)),
    *(event(300 + n, " ", at(11)) for n in range(10)),
]

STOP_LISTS = {
    "base": [
        "",
        "zo",
        "zo",
        "ka",
        "cat ",
        "# a comment",
        "never",
        "\tdog",
        "two\nlines",
    ],
    "revised": ["zo", "dog", "\N{ZERO WIDTH NO-BREAK SPACE}cat"],
    "blank": [""],
}

TEXT_FILES = [
    (1, "in/a.txt", at(1), b"a\r\n\nb\r"),
    (2, "in/a.txt", at(1), b"other content"),
    (
        3,
        "in/é b.txt",
        at(2),
        BOM + BOM + b"two lines\x0c\xc2\x85\xe2\x80\xa8 x\n\xff\xe2\x82",
    ),
    (4, "in/mark.txt", at(2), BOM),
    (5, "in/empty.txt", at(2), b""),
    (6, "in/unreadable.txt", at(2), None),
    (7, "in/blank.txt", at(3), b"\n"),
    (8, "in/ends.txt", at(3), BOM + b"\r\r\n\n\r \x00\xd0\xa0"),
    (9, "in/a.txt", at(1), b"a\r\n\nb\r"),
    (10, "in/a.txt", at(4), b"a\r\n\nb\r"),
]

# file_id: (path, submitted_at, lines). File 99 was never submitted.
PROPERTY_FILES = {
    7: (
        "app",
        at(1),
        ["a=1", "b = 2", "a=3", "same=1", "gateway.stopwords.file=revised"],
    ),
    2: (
        "app",
        at(2),
        ["=a==1=2= 3", "#c=007", "\td\xa0=\N{IDEOGRAPHIC SPACE}x y", "same=1"],
    ),
    3: ("app", at(2), ["a=3", "A=4", "a\N{ZERO WIDTH SPACE}=5", "\x1fa=6", "same=1"]),
    4: ("app", at(3), ["a=lost", "", "only=here", "a=", "a:1", "===", None, "a=too"]),
    5: ("app", at(9), ["a=1", "a=2", "a=1", "gateway.stopwords.file=blank"]),
    6: (
        "other",
        at(9),
        ["gateway.stopwords.file=unknown", "feed.stopwords.file=blank"],
    ),
    8: ("other", at(15), ["feed.stopwords.file=revised", "b=9", "gone=1"]),
    1: ("other", at(16), []),
    9: ("third", at(20), ["b=10", "fresh=1", "old=new", "e\\=f=g"]),
    10: ("fourth", at(1), [".stopwords.file=revised", "a=1", "b=10", "b=11"]),
    11: ("fifth", at(9), ["a=8", "# b=10", "FRESH=1"]),
    99: (None, None, ["a=stray", "a=again", "bad"]),
}

STORED_COUNTS = {
    "cat": 5,
    "zo": 9,
    "dog": 2**31,
    "punctual": 1,
    "gone": 2**31 - 1,
    "": 256,
    "least": -(2**31),
    "below": -(2**31) - 1,
}

STORED_PAIRS = {
    "a": "3",
    "old": "value",
    "untouched": "",
    "alias.colour": "color",
    "alias.color": "hue",
    "alias.grey": "zo",
    "alias.ka": "two words",
    "alias.cat": "cat",
    "alias.x": "y",
    "alias.y": "x",
    "alias.into": "x",
    "alias.": "colour",
    "alias.tie": "",
    "Alias.dog": "no",
    **{f"alias.link{n}": f"link{n + 1}" for n in range(9)},
}

LEGACY_ROWS = [
    ("mr_output", b"cat", b"\x00\x00\x01\x00"),
    ("mr_output", b"", b"\x7f\xff\xff\xff"),
    ("mr_output", b"wrapped", b"\x80\x00\x00\x00"),
    ("mr_output", b"short", b"\x01\x02"),
    ("mr_output", b"none", b""),
    ("mr_output", b"long", b"\xff" * 12),
    ("mr_output", b"\xff", b""),
    ("spark_output", b" cat ", b""),
    ("spark_output", b"four", "éé".encode()),
    ("spark_output", b"cut", b"\xe2\x82"),
    ("elsewhere", b"\xff", b"\xff"),
]


def tables() -> dict[str, tuple[str, list[tuple]]]:
    """Return each table's schema and rows, keyed by table name."""
    dst_gap_timestamp = at(9, 2.5, microsecond=7).replace(tzinfo=None)
    return {
        "stream_events": (EVENT_SCHEMA, EVENTS),
        "stopword_lines": (
            dataset.STOPWORD_LINES_SCHEMA,
            [
                (name, *line)
                for name, lines in STOP_LISTS.items()
                for line in enumerate(lines, 1)
            ],
        ),
        "text_files": (dataset.TEXT_FILES_SCHEMA, TEXT_FILES),
        "property_files": (
            dataset.PROPERTY_FILES_SCHEMA,
            [
                (file_id, path, submitted_at)
                for file_id, (path, submitted_at, _) in PROPERTY_FILES.items()
                if path
            ],
        ),
        "property_lines": (
            dataset.PROPERTY_LINES_SCHEMA,
            [
                (file_id, *line)
                for file_id, (_, _, lines) in PROPERTY_FILES.items()
                for line in reversed(list(enumerate(lines, 1)))
            ],
        ),
        "stored_counts": (dataset.STORED_COUNTS_SCHEMA, list(STORED_COUNTS.items())),
        "stored_pairs": (dataset.STORED_PAIRS_SCHEMA, list(STORED_PAIRS.items())),
        "legacy_rows": (dataset.LEGACY_ROWS_SCHEMA, LEGACY_ROWS),
        "documents": (
            "doc_id bigint, text string",
            [(1, "the The the, a\vb"), (2, None), (3, "the The the, a\vb"), (4, "")],
        ),
        "events": (
            "event_id bigint, ts timestamp_ntz, props string",
            [
                *[(1, dst_gap_timestamp, "é")] * 2,
                (2, None, "no time"),
                (3, at(-30000, microsecond=1).replace(tzinfo=None), None),
                (4, dst_gap_timestamp, ""),
            ],
        ),
    }


def write(output_dir: Path, with_rows: bool = True) -> Path:
    """Write the tables to ``output_dir`` as Parquet, with schemas only if ``with_rows`` is false."""
    for name, (schema, rows) in tables().items():
        pq.write_table(
            arrow_table(schema, rows if with_rows else []),
            output_dir / f"{name}.parquet",
        )
    return output_dir
