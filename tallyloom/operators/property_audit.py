"""Audit reports for the property table: value history, conflicts and per-file changes.

The inputs are those of :mod:`tallyloom.operators.properties`. No operation shuffles all rows for
a key, a file or a path into a single task.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.pairs import normalize_key
from tallyloom.functions.times import timestamp_literal
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ordered import OrderedRows
from tallyloom.operators.properties import (
    FILE_ORDER,
    LOAD_ORDER,
    accepted_files,
    get_accepted_writes,
    extract_pairs,
    get_file_order_columns,
    latest_by_key,
    extract_writes,
)
from tallyloom.scratch import materialize


def find_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys set to different values within one file, where line order decides the result."""
    value_stats = (
        extract_pairs(lines)
        .groupBy("file_id", "prop_key", "prop_value")
        .agg(
            F.count("*").alias("n_lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    key_stats = value_stats.groupBy("file_id", "prop_key").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_values"),
        F.min_by("prop_value", "first_line_no").alias("earliest_value"),
        F.max_by("prop_value", "last_line_no").alias("winning_value"),
        F.max("last_line_no").alias("winning_line_no"),
    )
    return key_stats.where(F.col("n_values") > 1)


def history(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Build each key's SCD Type 2 history from accepted files, with versions and validity ranges.

    A file creates a version only if it changes the value. ``valid_to`` is null for the current one.
    """
    settings = _get_file_settings(lines, accepted_files(lines, submitted))
    versions = (
        _with_old_value(settings)
        .where(~F.col("prop_value").eqNullSafe(F.col("old_value")))
        .scan(
            totals={"version_no": F.lit(1)},
            following={"valid_to": F.col("submitted_at")},
        )
    )
    return versions.rows().select(
        "prop_key",
        "version_no",
        "prop_value",
        "file_id",
        F.col("submitted_at").alias("valid_from"),
        "valid_to",
    )


def plan_rollback(
    lines: DataFrame, submitted: DataFrame, baseline: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the keys whose current value differs from their value at ``as_of``.

    ``action`` is ``restore``, or ``delete`` for a key that did not exist then. ``baseline`` is the
    property table before the first file. A file submitted exactly at ``as_of`` counts as loaded.
    """
    write = F.struct(*LOAD_ORDER, "prop_value")
    within_cutoff = F.coalesce(
        F.col("submitted_at") <= timestamp_literal(as_of), F.lit(True)
    )
    values = (
        get_accepted_writes(lines, submitted)
        .unionByName(baseline, allowMissingColumns=True)
        .groupBy("prop_key")
        .agg(
            F.max(write)["prop_value"].alias("current_value"),
            F.max(F.when(within_cutoff, write))["prop_value"].alias("earlier_value"),
        )
    )
    current = F.col("current_value")
    earlier = F.col("earlier_value")
    action = F.when(earlier.isNull(), "delete").otherwise("restore")
    return values.where(~current.eqNullSafe(earlier)).withColumn("action", action)


def summarize_load_changes(
    lines: DataFrame, submitted: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Count each accepted file's inserted, updated and unchanged keys, and the resulting total.

    ``baseline`` is the property table before the first file.
    """
    accepted = materialize(
        accepted_files(lines, submitted).select(*FILE_ORDER), "accepted-files"
    )
    # Baseline rows have no submission time, and nulls sort first.
    settings = _get_file_settings(lines, accepted).unionByName(
        baseline, allowMissingColumns=True
    )
    old, new = F.col("old_value"), F.col("prop_value")
    change_counts = (
        _with_old_value(settings)
        .rows()
        .groupBy("file_id")
        .agg(
            F.count_if(old.isNull()).alias("n_inserted"),
            F.count_if(old != new).alias("n_updated"),
            F.count_if(old == new).alias("n_unchanged"),
        )
    )
    count_columns = ["n_inserted", "n_updated", "n_unchanged"]
    per_file = accepted.join(change_counts, "file_id", "left").fillna(0, count_columns)
    cumulative = OrderedRows.of(per_file, [], FILE_ORDER).scan(
        totals={"added": F.col("n_inserted")}
    )
    table_keys = F.col("added") + baseline.agg(F.count("*")).scalar()
    return cumulative.rows().select(
        "file_id", *count_columns, table_keys.alias("table_keys")
    )


def diff_file_versions(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Return the keys added, removed or changed between consecutive accepted files of a path."""
    file_id = F.col("file_id")
    file_versions = (
        OrderedRows.of(accepted_files(lines, submitted), ["file_path"], FILE_ORDER)
        .scan(previous={"before": file_id}, following={"after": file_id})
        .rows()
        .select("file_id", "before", "after")
    )
    # Each write is the new value in its own file's diff and the old value in the next file's.
    comparisons = F.array(
        _build_comparison_struct(file_id, F.col("before"), is_new=True),
        _build_comparison_struct(F.col("after"), file_id, is_new=False),
    )
    is_new = F.col("is_new")
    line_no = F.col("line_no")
    compared = (
        extract_writes(lines, file_versions)
        .select("prop_key", "prop_value", "line_no", F.inline(comparisons))
        .dropna(subset=["file_id", "previous_file_id"])
        .groupBy("file_id", "prop_key", "previous_file_id")
        .agg(
            F.max_by("prop_value", F.when(~is_new, line_no)).alias("old_value"),
            F.max_by("prop_value", F.when(is_new, line_no)).alias("new_value"),
        )
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return compared.where(~old.eqNullSafe(new)).select(
        "file_id",
        "prop_key",
        "previous_file_id",
        change_kind.alias("change_kind"),
        old,
        new,
    )


def find_orphaned_keys(
    lines: DataFrame, submitted: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Find keys that remain in the property table but are not set by any path's latest file.

    ``last_file_id`` is null for keys found only in ``baseline``, the table before the first file.
    """
    accepted = accepted_files(lines, submitted)
    latest_files = _get_latest_files(accepted).select(
        "file_id", F.lit(True).alias("current")
    )
    key_stats = (
        extract_writes(lines, accepted.join(latest_files, "file_id", "left"))
        .unionByName(baseline, allowMissingColumns=True)
        .groupBy("prop_key")
        .agg(
            F.max(F.struct(*LOAD_ORDER, "prop_value")).alias("last"),
            F.count("current").alias("current_writes"),
        )
    )
    return key_stats.where(F.col("current_writes") == 0).select(
        "prop_key", "last.prop_value", F.col("last.file_id").alias("last_file_id")
    )


def find_cross_file_conflicts(lines: DataFrame, submitted: DataFrame) -> DataFrame:
    """Find keys with conflicting values across the latest files of different paths.

    The most recently submitted path wins, so resubmitting another path can change the value.
    ``overruled_paths`` is the number of paths whose value differs from the winning one.
    """
    latest_files = _get_latest_files(accepted_files(lines, submitted))
    settings = latest_by_key(
        extract_writes(lines, latest_files), ["file_path", "prop_key"]
    )
    write = F.struct(*FILE_ORDER, "file_path")
    value_stats = settings.groupBy("prop_key", "prop_value").agg(
        F.count("*").alias("n_paths"), F.max(write).alias("last")
    )
    key_stats = value_stats.groupBy("prop_key").agg(
        F.sum("n_paths").alias("n_paths"),
        F.count("*").alias("n_values"),
        F.max_by("prop_value", "last").alias("winning_value"),
        F.max("last")["file_path"].alias("winning_path"),
        (F.sum("n_paths") - F.max_by("n_paths", "last")).alias("overruled_paths"),
    )
    return key_stats.where(F.col("n_values") > 1)


def find_lookalike_keys(
    lines: DataFrame, submitted: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Find loaded keys that are near-duplicates of another key, and probably unintended.

    They differ from ``usual_key``, the most frequently written variant, by case, an invisible
    character, or a ``#`` intended as a comment marker. A baseline key counts as one write.
    """
    writes = (
        get_accepted_writes(lines, submitted)
        .select("prop_key")
        .union(baseline.select("prop_key"))
    )
    keys = writes.groupBy("prop_key").agg(F.count("*").alias("n_writes"))
    keys = materialize(
        keys.withColumn("as_read", normalize_key(F.col("prop_key"))), "keys"
    )
    key = F.col("prop_key")
    n_writes = F.col("n_writes")
    preference_order = F.struct(-n_writes, key != F.col("as_read"), key)
    canonical_keys = keys.groupBy("as_read").agg(
        F.min_by(key, preference_order).alias("usual_key"),
        F.max(n_writes).alias("usual_writes"),
        F.count("*").alias("n_forms"),
    )
    return (
        lookup_join(keys, canonical_keys.where(F.col("n_forms") > 1), ["as_read"])
        .where(key != F.col("usual_key"))
        .select(key, n_writes, "usual_key", "usual_writes")
    )


def _get_latest_files(accepted: DataFrame) -> DataFrame:
    """Return the latest file for each path."""
    latest_file = F.max(F.struct(*FILE_ORDER)).alias("last")
    return accepted.groupBy("file_path").agg(latest_file).select("file_path", "last.*")


def _get_file_settings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the final value of each key within each of ``files``."""
    last_lines = latest_by_key(
        extract_pairs(lines), ["file_id", "prop_key"], ["line_no"]
    )
    return lookup_join(
        last_lines.drop("line_no"),
        files.select(*get_file_order_columns(files)),
        ["file_id"],
    )


def _with_old_value(settings: DataFrame) -> OrderedRows:
    ordered = OrderedRows.of(settings, ["prop_key"], get_file_order_columns(settings))
    return ordered.scan(previous={"old_value": F.col("prop_value")})


def _build_comparison_struct(
    file_id: Column, previous_file_id: Column, is_new: bool
) -> Column:
    return F.struct(
        file_id.alias("file_id"),
        previous_file_id.alias("previous_file_id"),
        F.lit(is_new).alias("is_new"),
    )
