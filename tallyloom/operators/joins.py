"""Joins that stay parallel when the join key is heavily skewed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.ordered import OrderedRows
from tallyloom.scratch import materialize

# Maximum number of changes that a row is compared with in an as-of join.
MAX_COMPARED_CHANGES = 500
# Only the most frequent keys are salted. Any other key has under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 200
MAX_BROADCAST_BYTES = 16 * 2**20
# Maximum Bloom filter size in 64-bit words. Each key sets _BITS_PER_KEY bits of a single word.
FILTER_WORDS = 2**22
_BITS_PER_KEY = 3
_STEPS_PER_DOUBLING = 8


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint to ``table`` if its size, ``n_bytes``, is within the broadcast limit."""
    return F.broadcast(table) if n_bytes <= MAX_BROADCAST_BYTES else table


def build_hot_key_filter(
    table: DataFrame, key: str, count_column: str, size: Column, max_size: int
) -> Column:
    """Build a filter for the most used rows of ``table`` whose total ``size`` fits in ``max_size``.

    If the whole table is too large to broadcast, broadcasting these rows leaves few lookups to
    shuffle. ``count_column`` holds a usage count of at least 1, and a hash of ``key`` breaks ties.
    Only a histogram of a few hundred buckets is collected to the driver.
    """
    bucket = F.floor(
        _STEPS_PER_DOUBLING * F.log2(F.col(count_column) + F.hash(key) / 2**32)
    )
    total_size = 0
    for level, bucket_size in sorted(
        table.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
    ):
        total_size += bucket_size
        if total_size > max_size:
            return bucket > level
    return F.lit(True)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with one or a few rows per key.

    Null keys never match. ``condition`` is an optional additional join predicate.

    Spark broadcasts the table if it estimates it to be small. Otherwise adaptive query execution
    splits hot keys across tasks, but only if the join shares no shuffle with an adjacent
    aggregation or join. ``greatest(key, key)`` equals the key but prevents that sharing.

    Use ``how="left"`` for exploded ``rows``: Spark estimates their size from before the explode,
    and may broadcast them in an inner join.
    """
    renames = {name: f"_offered_{name}" for name in key}
    predicates = [
        F.greatest(lhs, lhs) == F.greatest(rhs, rhs) for lhs, rhs in renames.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return rows.join(table.withColumnsRenamed(renames), predicates, how).drop(
        *renames.values()
    )


def shuffle_hash_join(
    rows: DataFrame, table: DataFrame, key: str, n_tasks: int
) -> DataFrame:
    """Run a left :func:`lookup_join` without sorting, for ``rows`` that have no hot keys.

    ``n_tasks`` must be large enough for each partition of ``table`` to fit in memory. If only one
    task is needed, Spark chooses the join strategy.
    """
    if n_tasks > 1:
        n_tasks = max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        rows = rows.repartition(n_tasks, F.greatest(key, key))
        table = table.repartition(n_tasks, F.greatest(key, key)).hint("shuffle_hash")
    return lookup_join(rows, table, [key], "left")


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    key_counts: DataFrame,
    salt_by: Column,
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Run a :func:`lookup_join` that salts hot keys, regardless of how well their rows compress.

    ``key_counts`` has the ``key`` and its row count in ``count``; infrequent keys may be omitted.
    A hot key's rows are distributed across tasks by a hash of ``salt_by``, which should differ
    between them, and the key's rows in ``table`` are replicated for each salt value.
    """
    n_tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.least(F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * n_tasks)).cast(
        "int"
    )
    hot_keys = F.broadcast(
        key_counts.where(F.col("count") > ROWS_PER_SALT)
        .select(F.xxhash64(*key).alias("_hot_key"), "count")
        .orderBy(F.desc("count"), "_hot_key")
        .limit(MAX_SALTED_KEYS)
        .groupBy("_hot_key")
        .agg(F.max(n_salts).alias("_n_salts"))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys, F.xxhash64(*key) == F.col("_hot_key"), "left")
        return joined.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    salts_per_key = F.coalesce("_n_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.hash(salt_by), salts_per_key))
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return lookup_join(
        salted_rows, replicated_table, [*key, "_salt"], how, condition
    ).drop("_salt")


def mark_candidates(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add ``is_candidate``: true if the row's ``key`` is in ``keys``, with a few false positives.

    ``rows`` is not shuffled. The keys are broadcast as a Bloom filter of bounded size, so the
    false positive rate rises once there are tens of millions of keys.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    positions = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    masks = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined = rows.join(F.broadcast(bloom), word_index == F.col("_word"), "left")
    might_contain = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.withColumn("is_candidate", might_contain).drop("_word", "_bits")


def as_of_join(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    value: str,
    max_comparisons: int = MAX_COMPARED_CHANGES,
) -> DataFrame:
    """Add to each row the ``value`` of its key's latest change at or before the row's ``time``.

    ``changes`` must be unique on ``key`` and ``time``. Rows before a key's first change get null.

    Most keys change rarely and use a range join on the intervals between changes. That would be
    quadratic for keys with more than ``max_comparisons`` changes, so those use a sort instead.

    If a shuffle is needed, hot keys, including null, are salted with a hash of the whole row.
    Give duplicate rows a distinguishing column so that they can be spread across tasks.
    """
    changes = materialize(changes.select(key, time, value), "changes")
    high_churn_keys = (
        changes.groupBy(key).count().where(F.col("count") > max_comparisons).select(key)
    )
    row_bytes = 64 + F.octet_length(F.concat_ws("", key, value))
    can_broadcast = (
        changes.agg(F.sum(row_bytes)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES
    if high_churn_keys.isEmpty():
        return _as_of_join_by_range(rows, changes, key, time, value, can_broadcast)
    high_churn_keys = materialize(high_churn_keys, "busy-keys")
    low_churn = [
        lookup_join(df, high_churn_keys, [key], "left_anti") for df in (rows, changes)
    ]
    high_churn = [
        lookup_join(df, high_churn_keys, [key], "left_semi") for df in (rows, changes)
    ]
    return _as_of_join_by_range(
        *low_churn, key, time, value, can_broadcast
    ).unionByName(_as_of_join_by_sort(*high_churn, key, time, value))


def _as_of_join_by_range(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    time: str,
    value: str,
    can_broadcast: bool,
) -> DataFrame:
    next_change = F.lead(time).over(Window.partitionBy(key).orderBy(time))
    intervals = changes.select(
        key, value, F.col(time).alias("_from"), next_change.alias("_to")
    )
    start, end = F.col("_from"), F.col("_to")
    in_interval = (start <= F.col(time)) & (end.isNull() | (F.col(time) < end))
    if can_broadcast:
        joined = lookup_join(rows, F.broadcast(intervals), [key], "left", in_interval)
    else:
        key_counts = rows.groupBy(key).count()
        row_struct = F.struct(*rows.columns)
        joined = salted_join(
            rows, intervals, [key], key_counts, row_struct, "left", in_interval
        )
    return joined.drop("_from", "_to")


def _as_of_join_by_sort(
    rows: DataFrame, changes: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Forward-fill changes to the rows' distinct keys and times, without sorting other columns."""
    lookup_times = (
        rows.select(key, time).dropna().distinct().withColumn("_asks", F.lit(True))
    )
    timeline = changes.withColumn("_asks", F.lit(False)).unionByName(
        lookup_times, allowMissingColumns=True
    )
    as_of_values = (
        OrderedRows.of(timeline, [key], [time, "_asks"])
        .scan(previous={"_in_force": F.col(value)})
        .rows()
        .where(F.col("_asks") & F.col("_in_force").isNotNull())
        .select(key, time, F.col("_in_force").alias(value))
    )
    key_counts = rows.groupBy(key, time).count()
    return salted_join(
        rows, as_of_values, [key, time], key_counts, F.struct(*rows.columns)
    )
