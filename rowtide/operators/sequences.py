"""Skew-aware window functions over each key's ordered rows.

A window partitioned by key sends all rows of a key to one task. Here, a hot key's rows are range-partitioned
into slices by sort order, and the window runs within each slice. One summary row per slice then propagates
results across slice boundaries. Other keys have a single slice and cost the same as a plain window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from rowtide.operators.shapes import top_row_per_key, reverse_order
from rowtide.operators.skew import HOT_SAMPLES, SAMPLES_PER_SLICE, sample_for_skew
from rowtide.sources.folders import materialize

SLICE = "_slice"

# Split points are embedded in the plan as JSON literals, which Spark constant-folds into arrays.
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over the rows preceding (``backwards``) or following the current row.

    ``running`` aggregates values over a window, with the nearest row last. ``summary`` aggregates a whole slice,
    given the values and sort key. ``combine`` merges the result from a row's slice with that from other slices.
    """

    value: Column
    backwards: bool
    running: Callable[[Column], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(
        self, value: Column, keys: Sequence[str], order: Sequence[Column]
    ) -> Column:
        """Aggregate ``value`` over the preceding or following rows, partitioned by ``keys``."""
        sort_cols = order if self.backwards else [column.desc() for column in order]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.running(value).over(window)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _nearest_non_null(value: Column | str, backwards: bool) -> WindowAggregate:
    def get_boundary_value(values: Column, order: Column) -> Column:
        return (F.max_by if backwards else F.min_by)(
            values, F.when(values.isNotNull(), order)
        )

    return WindowAggregate(
        _to_column(value),
        backwards,
        partial(F.last, ignorenulls=True),
        get_boundary_value,
        F.coalesce,
    )


def _running_sum(value: Column, backwards: bool) -> WindowAggregate:
    def add(local_sum: Column, cross_slice_sum: Column) -> Column:
        return F.coalesce(local_sum, F.lit(0)) + F.coalesce(cross_slice_sum, F.lit(0))

    return WindowAggregate(
        value, backwards, F.sum, lambda values, _: F.sum(values), add
    )


def _indicator(condition: Column | None) -> Column:
    return F.lit(1) if condition is None else condition.cast("int")


def previous(value: Column | str) -> WindowAggregate:
    """Return the last non-null value in the preceding rows. Wrap the value in a struct to include nulls."""
    return _nearest_non_null(value, backwards=True)


def following(value: Column | str) -> WindowAggregate:
    """Return the first non-null value in the following rows."""
    return _nearest_non_null(value, backwards=False)


def count_before(condition: Column | None = None) -> WindowAggregate:
    """Count the preceding rows, optionally only those matching ``condition``."""
    return _running_sum(_indicator(condition), backwards=True)


def count_after(condition: Column | None = None) -> WindowAggregate:
    """Count the following rows, optionally only those matching ``condition``."""
    return _running_sum(_indicator(condition), backwards=False)


def max_before(value: Column | str) -> WindowAggregate:
    """Return the maximum value in the preceding rows, or null if there is none."""
    return WindowAggregate(
        _to_column(value), True, F.max, lambda values, _: F.max(values), F.greatest
    )


def min_after(value: Column | str) -> WindowAggregate:
    """Return the minimum value in the following rows, or null if there is none."""
    return WindowAggregate(
        _to_column(value), False, F.min, lambda values, _: F.min(values), F.least
    )


class Sequences:
    """A skew-aware window sorted by ascending ``order``, which must be unique within a key and never all null.

    ``measure_on`` is sampled to find hot keys and their split points. It can be any cheap DataFrame with the same
    distribution as the rows to annotate. Without keys, all rows form one sequence. For example, this is ``lag``::

        Sequences(log, ["id"], ["lsn"]).annotate(log, previous_op=previous("op"))
    """

    def __init__(
        self, measure_on: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ):
        self.keys = list(keys)
        self.order = [_to_column(column) for column in order]
        self._place = F.struct(*self.order) if len(order) > 1 else self.order[0]
        key_hash = F.xxhash64(F.lit(0), *keys)
        point = F.struct(
            *[
                column.alias(f"part{index}")
                for index, column in enumerate([key_hash, *self.order])
            ]
        )
        sample = sample_for_skew(measure_on).select(point.alias("point"))
        split_points = _split_points_by_hot_key(sample)

        self._point_type = sample.schema["point"].dataType.toNullable()
        self._point = point.cast(self._point_type)
        self._is_hot = key_hash.isin(*split_points)
        self._cuts = [
            split_point
            for key in sorted(split_points)
            for split_point in split_points[key]
        ]

    def annotate(self, rows: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per aggregate. Rows with hot keys are read twice, so ``rows`` must be deterministic."""
        sliced = rows if SLICE in rows.columns else self.with_slices(rows)
        slice_keys = [*self.keys, SLICE]
        local_aggs = {
            f"_near_{name}": agg.over(agg.value, slice_keys, self.order)
            for name, agg in aggregates.items()
        }
        windowed = sliced.withColumns(local_aggs)
        if self._cuts:
            # Safe to broadcast: there is one summary per hot-key slice, so the sample size bounds their number.
            summaries = F.broadcast(
                self._across_slices(sliced.filter(self._is_hot), aggregates)
            )
            windowed = windowed.join(
                summaries, F.struct(*slice_keys) == F.col("_far_slice"), "left"
            )
        combined = [
            agg.combine(
                F.col(f"_near_{name}"),
                F.col(f"_far_{name}") if self._cuts else F.lit(None),
            ).alias(name)
            for name, agg in aggregates.items()
        ]
        return windowed.select(
            *[name for name in rows.columns if name not in aggregates], *combined
        )

    def number(self, rows: DataFrame, name: str, first: Column | int = 1) -> DataFrame:
        """Assign consecutive row numbers within each key in sort order, starting at ``first``."""
        return self.annotate(rows, **{name: count_before()}).withColumn(
            name, F.col(name) + first
        )

    def without_copies(self, rows: DataFrame, arrival_col: str) -> DataFrame:
        """Deduplicate on the key and order columns, keeping the row with the lowest ``arrival_col``.

        The result keeps its ``SLICE`` column, so annotating it needs no further shuffle. Heavy duplication implies
        a hot key, so only hot keys are deduplicated up front, and materialized once for all later aggregates.
        """
        sliced = rows.filter(~self._is_hot).withColumn(SLICE, F.lit(0))
        if self._cuts:
            hot_rows = rows.filter(self._is_hot).withColumn("_place", self._place)
            deduplicated = top_row_per_key(
                hot_rows, [*self.keys, "_place"], reverse_order(arrival_col)
            ).drop("_place")
            sliced = materialize(self.with_slices(deduplicated)).unionByName(sliced)
        window = Window.partitionBy(*self.keys, SLICE).orderBy(*self.order, arrival_col)
        flagged = sliced.withColumn(
            "_is_copy", F.lag(self._place).over(window).eqNullSafe(self._place)
        )
        return flagged.filter(~F.col("_is_copy")).drop("_is_copy")

    def with_slices(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, an index that is non-decreasing in each key's sort order.

        The index comes from a binary search over the split points, unrolled into one projection per step so that
        Spark can compile it. Non-hot keys have a null search point and stay in slice 0.
        """
        sliced = rows.withColumns(
            {"_point": F.when(self._is_hot, self._point), SLICE: F.lit(0)}
        )
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots_json = json.dumps(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = F.get(
                F.from_json(
                    F.lit(pivots_json),
                    ArrayType(self._point_type),
                    _LOSSLESS_JSON_OPTIONS,
                ),
                SLICE,
            )
            sliced = sliced.withColumn(
                SLICE,
                2 * F.col(SLICE) + F.when(pivot <= F.col("_point"), 1).otherwise(0),
            )
        return sliced.drop("_point")

    def _across_slices(
        self, hot_rows: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """For each slice, compute the aggregates over the same key's preceding or following slices."""
        slice_keys = [*self.keys, SLICE]
        partials = [
            agg.summary(agg.value, self._place).alias(f"_own_{name}")
            for name, agg in aggregates.items()
        ]
        cross_slice_aggs = [
            agg.over(F.col(f"_own_{name}"), self.keys, [F.col(SLICE)]).alias(
                f"_far_{name}"
            )
            for name, agg in aggregates.items()
        ]
        return (
            hot_rows.groupBy(*slice_keys)
            .agg(*partials)
            .select(F.struct(*slice_keys).alias("_far_slice"), *cross_slice_aggs)
        )


def _split_points_by_hot_key(sample: DataFrame) -> dict[int, list[dict]]:
    """Map each hot key's hash to its sorted split points, one for every ``SAMPLES_PER_SLICE`` sampled points."""
    by_key = sample.groupBy("point.part0").agg(
        F.sort_array(F.collect_list("point")).alias("points")
    )
    splits = F.filter("points", lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0)
    hot_keys = by_key.filter(F.size("points") >= HOT_SAMPLES).select(
        "part0", F.to_json(splits, _LOSSLESS_JSON_OPTIONS)
    )
    return {
        key_hash: json.loads(splits_json)
        for key_hash, splits_json in hot_keys.collect()
    }
