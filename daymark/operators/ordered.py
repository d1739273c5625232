"""Skew-tolerant running totals, lag/lead and moving averages over ordered groups.

A window function sorts each group in a single task, which becomes a straggler when one key holds a
large share of the rows. This module splits such hot groups into blocks of consecutive rows. Each
block is computed independently, and a summary table with one row per block supplies the carry-over
from preceding blocks. All other groups use a regular window.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daymark.operators.frames import join_null_safe
from daymark.sources.storage import materialize

# Session config key: groups with at most this many rows are never split.
HOT_GROUP_MIN_ROWS = "spark.daymark.hotGroupMinRows"
_DEFAULT_MIN_ROWS = 50_000
_SAMPLE_SIZE_AT_THRESHOLD = 100

_BLOCK, _PLACE = "_block", "_place"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    There are fewer hot keys than partitions, so they can be broadcast. Group sizes are estimated
    from a sample, which affects only how the work is partitioned, never the computed values.
    """
    spark = df.sparkSession
    min_rows = int(spark.conf.get(HOT_GROUP_MIN_ROWS, str(_DEFAULT_MIN_ROWS)))
    fraction = min(1.0, _SAMPLE_SIZE_AT_THRESHOLD / min_rows)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    largest_df = counts_df.where(F.col("count") > min_rows * fraction).orderBy(
        F.desc("count")
    )
    candidates = largest_df.limit(_get_shuffle_partitions(df)).toArrow()
    if not candidates.num_rows:
        return None
    rows_per_partition = counts_df.agg(F.sum("count")).first()[
        0
    ] / _get_shuffle_partitions(df)
    hot_keys = candidates.filter(candidates["count"].to_numpy() > rows_per_partition)
    return (
        spark.createDataFrame(hot_keys, counts_df.schema).drop("count")
        if hot_keys.num_rows
        else None
    )


@dataclasses.dataclass(frozen=True)
class OrderedWindow:
    """Rows partitioned by `keys` (nulls included) and sorted by `order`, which must have no ties.

    Each method returns a new instance with added columns. Read the result from `rows`.

    Attributes:
        whole: Rows of the non-skewed groups, which are computed without splitting.
        blocks: Rows of the hot groups, if any, each with its block ID and position.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    whole: DataFrame
    blocks: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        superset_df: DataFrame | None = None,
    ) -> OrderedWindow:
        """Create a window over `df`, detecting hot keys on the cheaper `superset_df` if given."""
        hot_keys_df = find_hot_keys(df if superset_df is None else superset_df, keys)
        if hot_keys_df is None:
            return cls(keys, order, df)
        df = materialize(df)
        regular_df = join_null_safe(df, F.broadcast(hot_keys_df), keys, "anti")
        hot_df = join_null_safe(df, F.broadcast(hot_keys_df), keys, "semi")
        return cls(keys, order, regular_df, hot_df).reordered(order)

    @property
    def rows(self) -> DataFrame:
        if self.blocks is None:
            return self.whole
        return self.whole.unionByName(self.blocks.drop(_BLOCK, _PLACE))

    def reordered(self, order: Sequence[Column | str]) -> OrderedWindow:
        """Return the same groups with a different sort order."""

        def split_into_blocks(hot_df: DataFrame) -> DataFrame:
            ids = {
                _BLOCK: F.spark_partition_id(),
                _PLACE: F.monotonically_increasing_id(),
            }
            ranged_df = hot_df.repartitionByRange(
                _get_shuffle_partitions(hot_df), *self.keys, *order
            )
            # Range boundaries are sampled, so materialize to keep block assignments stable.
            return materialize(
                ranged_df.sortWithinPartitions(*self.keys, *order).withColumns(ids)
            )

        return dataclasses.replace(
            self._derive(self.whole, split_into_blocks), order=order
        )

    def with_columns(self, **exprs: Column) -> OrderedWindow:
        """Add columns that depend only on the current row."""
        return self._derive(
            self.whole.withColumns(exprs), lambda hot_df: hot_df.withColumns(exprs)
        )

    def running_sums(self, **exprs: Column) -> OrderedWindow:
        """Add cumulative sums up to and including the current row. Values must not be null."""
        return self._accumulate(
            exprs,
            in_block=lambda value, w: F.sum(value).over(
                w.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            of_block=F.sum,
            passed_on=lambda total, w: F.sum(total).over(
                w.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=lambda local_sum, carry: local_sum + F.coalesce(carry, F.lit(0)),
        )

    def last_known(self, **exprs: Column) -> OrderedWindow:
        """Forward-fill with the latest non-null value up to and including the current row."""
        return self._accumulate(
            exprs,
            in_block=lambda value, w: F.last(value, True).over(
                w.rowsBetween(*_CUMULATIVE_FRAME)
            ),
            of_block=lambda value: F.max_by(
                value, F.when(value.isNotNull(), F.col(_PLACE))
            ),
            passed_on=lambda last, w: F.last(last, True).over(
                w.rowsBetween(*_PRECEDING_FRAME)
            ),
            combine=F.coalesce,
        )

    def previous_row(self, output_col: str, *columns: str) -> OrderedWindow:
        """Add a struct of the previous row's columns; null for the first row of a group."""
        return self._neighbour(output_col, columns, F.lag, F.max_by)

    def next_row(self, output_col: str, *columns: str) -> OrderedWindow:
        """Add a struct of the next row's columns; null for the last row of a group."""
        return self._neighbour(output_col, columns, F.lead, F.min_by)

    def moving_average(
        self, output_col: str, value: Column, alpha: Column
    ) -> OrderedWindow:
        """Add an exponential moving average of `value` with a per-row smoothing factor `alpha`.

        `alpha` ranges from 0 to 1. An `alpha` of 1 resets the average and is required on the first
        row of each group. Neither `value` nor `alpha` may be null.
        """
        step_cols = {"_target": value.cast("double"), "_pull": alpha.cast("double")}
        smoothed = F.col("_target")

        def compute_blockwise(hot_df: DataFrame) -> DataFrame:
            composed_df = materialize(
                _compose_smoothing_steps(
                    hot_df.withColumns(step_cols), self._block, self.order
                )
            )
            last_steps_df = composed_df.groupBy(self._block).agg(
                *(F.max_by(column, _PLACE).alias(column) for column in step_cols)
            )
            carry_df = _compose_smoothing_steps(
                last_steps_df, self.keys, [_BLOCK]
            ).select(
                *self._block, F.lag(smoothed).over(self._block_order).alias("_opening")
            )
            carry_adjustment = (1 - F.col("_pull")) * (F.col("_opening") - smoothed)
            return (
                self._hand_over(composed_df, carry_df)
                .withColumn(
                    output_col, smoothed + F.coalesce(carry_adjustment, F.lit(0.0))
                )
                .drop(*step_cols, "_opening")
            )

        regular_df = _compose_smoothing_steps(
            self.whole.withColumns(step_cols), self.keys, self.order
        )
        return self._derive(
            regular_df.withColumn(output_col, smoothed).drop(*step_cols),
            compute_blockwise,
        )

    @property
    def _block(self) -> list[str]:
        return [*self.keys, _BLOCK]

    @property
    def _block_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_BLOCK)

    def _derive(
        self, regular_df: DataFrame, transform_hot: Callable[[DataFrame], DataFrame]
    ) -> OrderedWindow:
        hot_df = None if self.blocks is None else transform_hot(self.blocks)
        return dataclasses.replace(self, whole=regular_df, blocks=hot_df)

    def _hand_over(self, hot_df: DataFrame, carry_df: DataFrame) -> DataFrame:
        """Broadcast join each block's carry-over values.

        `carry_df` is small: one row per range plus one per hot key, so under two per partition.
        """
        return join_null_safe(hot_df, F.broadcast(carry_df), self._block, "left")

    def _neighbour(
        self,
        output_col: str,
        columns: Sequence[str],
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> OrderedWindow:
        return self._accumulate(
            {output_col: F.struct(*columns)},
            in_block=lambda row, w: offset_fn(row).over(w),
            of_block=lambda row: boundary_agg(row, _PLACE),
            passed_on=lambda boundary_row, w: offset_fn(boundary_row).over(w),
            combine=F.coalesce,
        )

    def _accumulate(
        self,
        exprs: dict[str, Column],
        in_block: Callable[[Column, WindowSpec], Column],
        of_block: Callable[[Column], Column],
        passed_on: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedWindow:
        """Combine a window within each block with a window over the per-block aggregates."""

        def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return df.withColumns(
                {name: in_block(exprs[name], window) for name in exprs}
            )

        def compute_blockwise(hot_df: DataFrame) -> DataFrame:
            summary_df = hot_df.groupBy(self._block).agg(
                *(of_block(expr).alias(name) for name, expr in exprs.items())
            )
            carry_cols = [
                passed_on(F.col(name), self._block_order).alias(name) for name in exprs
            ]
            carry_df = summary_df.select(
                *self._block, F.struct(*carry_cols).alias("_passed")
            )
            combined_cols = {
                name: combine(F.col(name), F.col("_passed")[name]) for name in exprs
            }
            partial_df = apply_window(hot_df, self._block)
            return (
                self._hand_over(partial_df, carry_df)
                .withColumns(combined_cols)
                .drop("_passed")
            )

        return self._derive(apply_window(self.whole, self.keys), compute_blockwise)


def _compose_smoothing_steps(
    steps_df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Replace `_target` (value) and `_pull` (alpha) with the composition of all steps so far.

    Two consecutive smoothing steps compose into one, so each batch uses a prefix scan with a
    doubling stride. Window functions cannot express this. Tasks stream their rows and never hold
    a whole group in memory.
    """

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        (old_value, old_alpha), (new_value, new_alpha) = first, second
        old_weight = old_alpha * (1 - new_alpha)
        alpha = old_weight + new_alpha
        value = (old_weight * old_value + new_alpha * new_value) / np.where(
            alpha > 0, alpha, 1
        )
        low = np.minimum(old_value, new_value)
        high = np.maximum(old_value, new_value)
        return np.stack([np.clip(value, low, high), alpha])

    def prefix_scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = np.zeros((2, 1))
        for batch in batches:
            batch_steps = np.stack(
                [batch["_target"].to_numpy(), batch["_pull"].to_numpy()]
            )
            prefix = np.hstack([carry, batch_steps])
            rows_before = np.minimum(
                batch["_rows_before"].to_numpy(), np.arange(len(batch)) + 1
            )
            stride = 1
            while len(indices := np.flatnonzero(rows_before >= stride) + 1):
                prefix[:, indices] = compose(
                    prefix[:, indices - stride], prefix[:, indices]
                )
                stride *= 2
            carry = prefix[:, -1:]
            for column, composed in zip(
                ("_target", "_pull"), prefix[:, 1:], strict=True
            ):
                field_index = batch.schema.get_field_index(column)
                batch = batch.set_column(
                    field_index, batch.field(field_index), pa.array(composed)
                )
            yield batch

    rows_before = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    sorted_df = (
        steps_df.repartition(*keys)
        .withColumn("_rows_before", rows_before)
        .sortWithinPartitions(*keys, *order)
    )
    return sorted_df.mapInArrow(prefix_scan, sorted_df.schema).drop("_rows_before")
