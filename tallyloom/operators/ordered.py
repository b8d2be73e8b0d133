"""Running totals and lag/lead values that avoid putting all rows of a key into one task.

A plain window sorts a whole key in one task, or the whole table if there is no key. This module
range-partitions the rows into blocks instead. Windows run within each block, and the state
carried between blocks is computed from one summary row per key and block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.scratch import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by non-null ``keys``, with an ascending ``order`` that is unique per group.

    ``blocked`` has a ``_block`` column that is non-decreasing in that order.
    """

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_one_block: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> OrderedRows:
        """Range-partition ``rows`` into similarly sized blocks, so a hot key spans many blocks.

        Boundaries are sampled, so the result is materialized to give all readers the same blocks.
        """
        partitioned = rows.repartitionByRange(*keys, *order).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
        metrics = Observation()
        materialized = materialize(
            partitioned.observe(metrics, F.max(BLOCK_COLUMN).alias("last")), "ordered"
        )
        return cls(materialized, keys, order, is_one_block=metrics.get.get("last") == 0)

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``, preserving their block assignments."""
        return replace(self, blocked=self.blocked.where(condition))

    def rows(self) -> DataFrame:
        """Return the rows as a plain DataFrame, without the block column."""
        return self.blocked.drop(BLOCK_COLUMN)

    def scan(
        self,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> OrderedRows:
        """Add window columns computed per key. Each argument maps output column names to:

        ``totals``     an integer amount, summed up to and including the current row
        ``previous``   a value, taken from the nearest preceding row where it is not null
        ``following``  a non-null value, taken from the next row
        """
        row_window = Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)
        block_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        sort_key = F.struct(*self.order)
        local_cols = {}
        block_aggs = {}
        carry_cols = {}
        final_cols = {}
        for name, amount in (totals or {}).items():
            local_cols[name] = F.sum(amount).over(_cumulative_window(row_window, 0))
            block_aggs[name] = F.sum(amount)
            carry_cols[name] = F.sum(name).over(_cumulative_window(block_window, -1))
            final_cols[name] = F.col(name) + F.coalesce(
                F.col("_carried")[name], F.lit(0)
            )
        for name, value in (previous or {}).items():
            local_cols[name] = F.last(value, ignorenulls=True).over(
                _cumulative_window(row_window, -1)
            )
            block_aggs[name] = F.max_by(value, F.when(value.isNotNull(), sort_key))
            carry_cols[name] = F.last(name, ignorenulls=True).over(
                _cumulative_window(block_window, -1)
            )
            final_cols[name] = F.coalesce(name, F.col("_carried")[name])
        for name, value in (following or {}).items():
            local_cols[name] = F.lead(value).over(row_window)
            block_aggs[name] = F.min_by(value, sort_key)
            carry_cols[name] = F.lead(name).over(block_window)
            final_cols[name] = F.coalesce(name, F.col("_carried")[name])
        if self.is_one_block:
            return replace(self, blocked=self.blocked.withColumns(local_cols))

        adjacent_block = F.coalesce(
            F.lag(BLOCK_COLUMN).over(block_window),
            F.lead(BLOCK_COLUMN).over(block_window),
        )
        carryover = (
            self.blocked.groupBy(*self.keys, BLOCK_COLUMN)
            .agg(*_alias_columns(block_aggs))
            .withColumns(
                {
                    "_carried": F.struct(*_alias_columns(carry_cols)),
                    "_other_block": adjacent_block,
                }
            )
            .where(F.col("_other_block").isNotNull())
            .select(*self.keys, BLOCK_COLUMN, "_carried")
        )
        joined = self.blocked.withColumns(local_cols).join(
            carryover, [*self.keys, BLOCK_COLUMN], "left"
        )
        return replace(self, blocked=joined.withColumns(final_cols).drop("_carried"))


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
