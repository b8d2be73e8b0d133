"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the schema and column values of ``documents``, including any extra
columns, regardless of their names.

The first stage drops null, empty and blank texts; otherwise, later stages would keep one of them
and pack it as a lone end token. Long texts are never truncated. A null language or source forms its
own group. Rows with the same id are treated as one document until mixing upsamples them, and rows
with a null id pass the filters. Ties are broken by smallest id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm import queries
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.mixing import Mixture, cyclic_weights
from tallyloom.llm.near_dedup import drop_near_duplicates
from tallyloom.llm.packing import pack
from tallyloom.llm.quality import drop_low_quality
from tallyloom.llm.support.scratch_tables import ScratchTables
from tallyloom.operators.partitioning import repartition_if_needed


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, as scored by a model trained on the trusted documents."""
    return drop_low_quality(
        repartition_if_needed(docs), queries.read_trusted_doc_ids(spark, sf_dir)
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(repartition_if_needed(docs))


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(repartition_if_needed(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return Mixture.plan(
        repartition_if_needed(docs), cyclic_weights(queries.SOURCE_WEIGHTS)
    ).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats. Each segment has a position, token ids and their CRC32."""
    return pack(repartition_if_needed(docs), queries.TOKENIZER).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_input_table(spark, sf_dir, "documents")
    previous_outputs = []
    with ScratchTables(spark, "pipeline") as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return scratch.keep(docs)
