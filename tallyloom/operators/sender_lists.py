"""Per-sender stop lists, configured by the loaded property ``SENDER.stopwords.file = LIST``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.counting import count_tokens
from tallyloom.operators.joins import lookup_join, as_of_join
from tallyloom.operators.properties import accepted_files, latest_by_key, extract_writes

SETTING_SUFFIX = ".stopwords.file"


def get_list_assignments(
    lines: DataFrame, submitted: DataFrame, list_lines: DataFrame, default_list: str
) -> DataFrame:
    """Return the history of stop list assignments as ``sender, valid_from, list_name``.

    A setting that refers to a list missing from ``list_lines`` falls back to ``default_list``.
    """
    key = F.col("prop_key")
    # File validation needs every line, but only lines containing the suffix need to be parsed.
    candidate_lines = lines.where(F.col("line").contains(SETTING_SUFFIX))
    writes = extract_writes(candidate_lines, accepted_files(lines, submitted))
    settings = latest_by_key(
        writes.where(key.endswith(SETTING_SUFFIX)),
        key=["prop_key", "submitted_at"],
        order=["file_id", "line_no"],
    )
    known_lists = list_lines.select(
        F.col("list_name").alias("prop_value"), "list_name"
    ).distinct()
    return lookup_join(settings, known_lists, ["prop_value"], "left").select(
        F.left(key, F.length(key) - len(SETTING_SUFFIX)).alias("sender"),
        F.col("submitted_at").alias("valid_from"),
        F.coalesce("list_name", F.lit(default_list)).alias("list_name"),
    )


def count_with_assigned_lists(
    texts: DataFrame, assignments: DataFrame, list_lines: DataFrame, default_list: str
) -> DataFrame:
    """Count words, filtering each event by the stop list its sender had when it was logged.

    Returns ``list_name, word, cnt``. Events without a sender or a setting use ``default_list``.
    """
    changes = assignments.withColumnRenamed("valid_from", "logged_at")
    assigned = as_of_join(texts, changes, "sender", "logged_at", "list_name")
    counts = count_tokens(
        assigned.fillna({"list_name": default_list}), by=["list_name"]
    )
    stop_words = list_lines.select("list_name", F.col("line").alias("word"))
    return lookup_join(
        counts, stop_words.distinct(), ["list_name", "word"], "left_anti"
    )
