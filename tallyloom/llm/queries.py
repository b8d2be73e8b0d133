"""Run each corpus operator on a directory of Parquet tables, replacing large outputs with digests.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding, label). Vocabulary files are looked up in
``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.embedding_dedup import find_similar_vectors
from tallyloom.llm.exact_dedup import find_exact_duplicates
from tallyloom.llm.line_dedup import remove_repeated_units
from tallyloom.llm.mixing import Mixture, cyclic_weights
from tallyloom.llm.near_dedup import find_near_duplicates
from tallyloom.llm.packing import pack
from tallyloom.llm.quality import score_quality
from tallyloom.llm.secret_scan import KINDS, find_secrets
from tallyloom.llm.suffix_dedup import remove_repeated_strings
from tallyloom.llm.support import corpus
from tallyloom.llm.support.spans import total_length
from tallyloom.llm.support.texts import WHITE_SPACE
from tallyloom.llm.token_store import TokenStore
from tallyloom.operators.partitioning import repartition_if_needed
from tallyloom.scratch import create_scratch_folder
from tallyloom.sources import files

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents that are labelled high quality and not labelled toxic."""
    labels = read_input_table(spark, data_dir, "labels")
    return labels.where("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with sources weighted 5, 2 and 1 round-robin."""
    return Mixture.plan(
        _read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).decisions()


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each back through its index."""
    docs = read_input_table(spark, data_dir, "documents")
    store = TokenStore.write(docs, create_scratch_folder(spark, "tokens"), TOKENIZER)
    return store.fetch(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its text without whitespace."""
    docs = _read_documents(spark, data_dir)
    normalized = F.col("text")
    for space in WHITE_SPACE.decode():
        normalized = F.replace(normalized, F.lit(space))
    digests = corpus.select_unique_texts(docs).select(
        "doc_id", F.sha2(normalized, 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).drop("fingerprint").join(digests, "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes."""
    return score_quality(
        _read_documents(spark, data_dir), read_trusted_doc_ids(spark, data_dir)
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secrets found in each document as ``kind:start:end``, with counts by kind."""

    def format_findings(findings: Column | str) -> Column:
        entries = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(entries, ",")

    def count_findings(kind: str) -> Column:
        matches = F.filter("findings", lambda finding: finding["kind"] == kind)
        return F.size(matches).cast("bigint").alias(f"n_{kind}")

    pattern_findings = F.filter("findings", lambda finding: finding["kind"] != "random")
    *pattern_counts, random_count = map(count_findings, KINDS)
    return find_secrets(_read_documents(spark, data_dir), TOKEN_RANKS).select(
        "doc_id",
        *pattern_counts,
        F.sha2(format_findings(pattern_findings), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        random_count,
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings seen in earlier documents."""
    return remove_repeated_strings(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("length").alias("n_bytes"),
        total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's similarity edges and component among vectors with the same label."""
    return find_similar_vectors(read_input_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in packed sequences of 1,024 tokens."""
    pieces = pack(_read_documents(spark, data_dir), TOKENIZER)
    placement_cols = "doc_tokens", "sequence_id", "offset", "row_id"
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *placement_cols
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen lines and passages."""
    return remove_repeated_units(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.col("length").alias("n_chars"),
        total_length("removed").alias("n_removed"),
        F.col("n_units").alias("n_removed_lines"),
        F.col("n_passages").alias("n_removed_passages"),
        F.col("removed").alias("removed_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(read_input_table(spark, data_dir, "documents"))
