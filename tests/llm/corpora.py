"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names the operators also use, added to inputs to catch name collisions.
CLASHING_COLUMNS = (
    "count kept keep_id component_id size rank row row_id start length offset ids removed tag"
    " copies rate seed weight shard block space point perplexity n_chars _salt _block"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from a synthetic vocabulary with skewed word frequencies."""
    rng = random.Random(seed)
    return " ".join(_word(int(3000 ** rng.random())) for _ in range(n_words))


def edited(text: str, *positions: int, mark: str = "changed") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls in each column, empty and huge texts, ties, and duplicate rows and IDs."""
    base_text = generate_text(1, 60)
    long_text = generate_text(2, 90_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ONE",
        "two words",
        base_text,
        base_text,
        base_text.replace(" ", "\n  "),
        edited(base_text, 30),
        f"{generate_text(3, 9)}\n{base_text} {generate_text(4, 40)}\n\n{generate_text(3, 9)}\r\n",
        "grüße 👩‍🔬 中文  a  b\x00c 　 <|endoftext|> it's  \n " * 4,
        "é" * 200,
        "xé" + "é" * 100,
        long_text,
        edited(long_text, 5, 70_000),
        "a" * 300_000,
        "a" * 70,
    ]
    rows = [(10 * n - 20, text, "en", f"src{n % 3}") for n, text in enumerate(texts)]
    return [
        *rows,
        rows[6],
        (-(2**63), generate_text(5, 20), None, "src1"),
        (2**63 - 1, generate_text(5, 20), "en", None),
        (7, "the lesser of two texts", "en", "src0"),
        (7, "the truer of two texts", "en", "src0"),
        (None, "a row without an id", "en", "src0"),
    ]


def corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus ``CLASHING_COLUMNS``."""
    padded_rows = [(*row, "en", "src")[:4] if len(row) == 2 else row for row in rows]
    return with_clashing_columns(
        frame(spark, DOCUMENTS_SCHEMA, padded_rows).coalesce(3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return the lexicographically greatest text for each non-null ID, in ascending ID order."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def sample_rows(data_dir: Path | str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(
        zip(*(table[name].to_pylist() for name in ("doc_id", "text", "lang", "source")))
    )


def _word(word_id: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))
