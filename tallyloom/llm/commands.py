"""Prepare training data on Spark. Each command reads Parquet and writes to a new location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom import cli
from tallyloom.llm import packing
from tallyloom.llm.embedding_dedup import THRESHOLD, find_similar_vectors
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.line_dedup import UNITS, remove_repeated_units
from tallyloom.llm.minhash import MinHash
from tallyloom.llm.mixing import Mixture, named_weights
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.quality import ORDER, drop_low_quality
from tallyloom.llm.secret_scan import find_secrets
from tallyloom.llm.suffix_dedup import MIN_LENGTH, remove_repeated_strings
from tallyloom.llm.token_store import TokenStore
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.sources import files


def filter_quality(
    spark: SparkSession, *, corpus: str, output: str, trusted: str, order: int = ORDER
) -> None:
    """Filter out low-quality documents using a language model trained on trusted documents."""
    docs = _check_output_and_read_input(spark, corpus, output)
    drop_low_quality(docs, spark.read.parquet(trusted), order=order).write.parquet(
        output
    )


def dedup_exact(spark: SparkSession, *, corpus: str, output: str) -> None:
    """Deduplicate documents with identical text, ignoring whitespace."""
    drop_exact_duplicates(
        _check_output_and_read_input(spark, corpus, output)
    ).write.parquet(output)


def dedup_near(
    spark: SparkSession,
    *,
    corpus: str,
    output: str,
    threshold: float = MinHash.threshold
) -> None:
    """Keep one document from each group of near duplicates."""
    drop_near_duplicates(
        _check_output_and_read_input(spark, corpus, output), MinHash(threshold)
    ).write.parquet(output)


def dedup_lines(
    spark: SparkSession, *, corpus: str, output: str, unit: str = "line"
) -> None:
    """Remove previously seen lines and passages from each text and record their positions."""
    remove_repeated_units(
        _check_output_and_read_input(spark, corpus, output), unit
    ).write.parquet(output)


def dedup_strings(
    spark: SparkSession, *, corpus: str, output: str, min_length: int = MIN_LENGTH
) -> None:
    """Remove byte substrings that occur in earlier documents and record their positions."""
    remove_repeated_strings(
        _check_output_and_read_input(spark, corpus, output), min_length
    ).write.parquet(output)


def dedup_vectors(
    spark: SparkSession, *, vectors: str, output: str, threshold: float = THRESHOLD
) -> None:
    """Cluster similar vectors and write each vector's cluster and whether it is kept."""
    find_similar_vectors(
        _check_output_and_read_input(spark, vectors, output), threshold
    ).write.parquet(output)


def scan_secrets(
    spark: SparkSession,
    *,
    corpus: str,
    output: str,
    ranks: str,
    mask: str | None = None
) -> None:
    """Scan each document for credentials and write their positions."""
    find_secrets(
        _check_output_and_read_input(spark, corpus, output), ranks, mask=mask
    ).write.parquet(output)


def mix(
    spark: SparkSession,
    *,
    corpus: str,
    output: str,
    weights: Sequence[tuple[str, float]]
) -> None:
    """Resample sources to their target weights. Sources without a weight are dropped."""
    docs = _check_output_and_read_input(spark, corpus, output)
    Mixture.plan(docs, named_weights(dict(weights))).apply(docs).write.parquet(output)


def write_tokens(
    spark: SparkSession, *, corpus: str, output: str, tokenizer: str
) -> None:
    """Write a token store that supports random access by document id."""
    TokenStore.write(spark.read.parquet(corpus), output, tokenizer)


def pack(
    spark: SparkSession,
    *,
    corpus: str,
    output: str,
    tokenizer: str,
    length: int = packing.CAPACITY
) -> None:
    """Pack documents into fixed-length training sequences."""
    segments = packing.pack(
        _check_output_and_read_input(spark, corpus, output), tokenizer, length
    )
    packing.build_sequences(segments, length).write.parquet(output)


def source_weight(written: str) -> tuple[str, float]:
    """Parse ``SOURCE=WEIGHT``."""
    source, weight = written.rsplit("=", 1)
    return source, float(weight)


def _check_output_and_read_input(
    spark: SparkSession, input_path: str, output: str
) -> DataFrame:
    """Read a command's input. Fail fast if ``output`` already exists, to avoid wasted work."""
    if files.exists(spark, output):
        raise FileExistsError(output)
    return repartition_if_needed(spark.read.parquet(input_path))


COMMANDS = {
    "filter-quality": filter_quality,
    "dedup-exact": dedup_exact,
    "dedup-near": dedup_near,
    "dedup-lines": dedup_lines,
    "dedup-strings": dedup_strings,
    "dedup-vectors": dedup_vectors,
    "scan-secrets": scan_secrets,
    "mix": mix,
    "write-tokens": write_tokens,
    "pack": pack,
}

_OPTIONS = {
    "corpus": {"help": "Parquet rows of doc_id, text, lang and source"},
    "length": {"help": "the tokens in a sequence (default: %(default)s)", "type": int},
    "mask": {"help": "also write the texts, with this in place of each finding"},
    "min_length": {
        "help": "the bytes in a repeat at least (default: %(default)s)",
        "type": int,
    },
    "order": {
        "help": "the words in the longest n-grams (default: %(default)s)",
        "type": int,
    },
    "output": {"help": "a new location for the result"},
    "ranks": {"help": "a tiktoken rank file"},
    "threshold": {"help": "the least similarity (default: %(default)s)", "type": float},
    "tokenizer": {"help": "a vocabulary file of the tokenizers library"},
    "trusted": {
        "help": "Parquet rows with the doc_id of each document known to be good"
    },
    "unit": {"help": "what is compared (default: %(default)s)", "choices": list(UNITS)},
    "vectors": {"help": "Parquet rows of vec_id, embedding and label"},
    "weights": {"help": "such as books=3 web=1", "type": source_weight, "nargs": "+"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    return cli.main(
        argv, spark, cli.build_parser(COMMANDS, _OPTIONS, "tallyloom.llm", __doc__)
    )
