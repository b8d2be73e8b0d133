"""Parsing, validating and ordering key=value files.

``lines`` holds their raw lines: ``file_id, line_no, line``. ``submitted`` holds one row per file
submitted to the loader: ``file_id, file_path, submitted_at``. An optional ``tie_break`` column
orders files with the same submission time and takes precedence over ``file_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.evaluation import evaluate_once
from tallyloom.functions.pairs import is_pair, pieces
from tallyloom.operators.joins import lookup_join

FILE_ORDER = ("submitted_at", "file_id")
LOAD_ORDER = (*FILE_ORDER, "line_no")

_MAX_ERROR_EXAMPLES = 5


class MalformedLinesError(ValueError):
    """Raised when one or more lines are missing a key or a value."""


def get_file_order_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the columns that sort the files in ``df`` into load order."""
    return (
        ("submitted_at", "tie_break", "file_id")
        if "tie_break" in df.columns
        else FILE_ORDER
    )


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``pieces``: the trimmed, non-empty fields from splitting each line on ``=``."""
    return lines.withColumn("pieces", evaluate_once(pieces(F.col("line"))))


def extract_pairs(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with its parsed ``prop_key`` and ``prop_value``, dropping malformed lines.

    A value ends at the next ``=``. Any remaining fields are returned in ``discarded``.
    """
    fields = F.col("pieces")
    extra_fields = F.array_join(F.slice(fields, 3, F.size(fields)), "=")
    parsed_columns = {
        "prop_key": F.get(fields, 0),
        "prop_value": F.get(fields, 1),
        "discarded": F.when(F.size(fields) > 2, extra_fields),
    }
    valid_lines = split_fields(lines).where(F.size(fields) >= 2)
    return valid_lines.withColumns(parsed_columns).drop("line", "pieces")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines missing a key or a value, with ``n_pieces`` (null for a null line)."""
    line = F.col("line")
    n_fields = F.array_size(pieces(line)).cast("bigint")
    return lines.where(~is_pair(line)).withColumn("n_pieces", n_fields)


def check_files(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Return every malformed line, with its ``file_path`` if the file was submitted."""
    paths = submitted.select("file_id", "file_path")
    return lookup_join(find_malformed_lines(lines), paths, ["file_id"], "left")


def find_rejected_lines(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Return lines that cannot be loaded, with a ``reason``: ``unknown_file`` or ``malformed``."""
    known_files = submitted.select("file_id", "file_path", F.lit(True).alias("known"))
    is_unknown = F.col("known").isNull()
    reason = F.when(is_unknown, "unknown_file").otherwise("malformed")
    return (
        lookup_join(lines, known_files, ["file_id"], "left")
        .where(is_unknown | ~is_pair(F.col("line")))
        .select("file_id", "file_path", "line_no", "line", reason.alias("reason"))
    )


def accepted_files(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Return the submitted files with no malformed lines. Empty files are accepted."""
    failed_files = find_malformed_lines(lines).select("file_id").distinct()
    return submitted.join(failed_files, "file_id", "left_anti")


def extract_writes(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the key-value pairs from the valid lines of ``files``, joined to the file columns."""
    return lookup_join(extract_pairs(lines).drop("discarded"), files, ["file_id"])


def get_accepted_writes(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Return the key-value pairs of accepted files only, as each file loads all or nothing."""
    return extract_writes(lines, accepted_files(lines, submitted))


def latest_by_key(
    writes: DataFrame,
    key: Sequence[str] = ("prop_key",),
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Return the ``prop_value`` and ``order`` columns of the latest write for each ``key``.

    ``order`` defaults to load order. Partial aggregation within each task avoids skew when every
    file sets the same key.
    """
    order = order or (*get_file_order_columns(writes), "line_no")
    latest_write = F.max(F.struct(*order, "prop_value")).alias("last")
    return writes.groupBy(*key).agg(latest_write).select(*key, "last.*")


def parse_properties(
    lines: DataFrame, order: Sequence[str] = ("line_no",)
) -> DataFrame:
    """Parse a single input into a ``prop_key, prop_value`` table. Every line must be valid.

    Validation is eager: :class:`MalformedLinesError` is raised at call time, with example lines.
    """
    examples = (
        find_malformed_lines(lines).select(*order, "line").take(_MAX_ERROR_EXAMPLES)
    )
    if examples:
        details = "; ".join(str(example.asDict()) for example in examples)
        raise MalformedLinesError(f"lines without a key and a value, such as {details}")
    return latest_by_key(extract_pairs(lines), order=order).select(
        "prop_key", "prop_value"
    )


def file_outcomes(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Add the load status and statistics to each submitted file.

    ``status`` is ``loaded`` or ``failed``; ``n_lines``, ``bad_lines``, ``first_bad_line`` and
    ``keys_written`` give the details.
    """
    is_valid = F.get("pieces", 1).isNotNull()
    parsed_lines = split_fields(lines).select(
        "file_id",
        F.when(is_valid, F.get("pieces", 0)).alias("prop_key"),
        F.when(~is_valid, F.col("line_no")).alias("bad_line"),
    )
    file_stats = parsed_lines.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count("bad_line").alias("bad_lines"),
        F.min("bad_line").alias("first_bad_line"),
        F.count_distinct("prop_key").alias("keys_written"),
    )
    is_loaded = F.col("bad_lines") == 0
    return (
        submitted.join(file_stats, "file_id", "left")
        .fillna(0, ["n_lines", "bad_lines", "keys_written"])
        .withColumn("status", F.when(is_loaded, "loaded").otherwise("failed"))
        .withColumn(
            "keys_written", F.when(is_loaded, F.col("keys_written")).otherwise(0)
        )
    )
