"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows for a key to one task. This module range-partitions hot
keys into slices by sort order and evaluates the window within each slice. Cross-slice state (the
previous row, a running total) comes from one summary row per slice. Hot-key rows are materialized
once; all other rows use a regular window and avoid that overhead. The result matches a regular
window regardless of the slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from depotflow.operators.skew import null_safe_isin, sample_slice_boundaries
from depotflow.sources.scratch import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into three steps for per-slice evaluation.

    ``summary`` aggregates a slice, given its rows' sort key. ``carry`` combines a key's slice
    summaries into a carry-in value for each slice. ``value`` computes a row's result from its
    slice's window and carry-in value.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    value: Callable[[WindowSpec, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous(column: str | Column) -> SlicedWindowFunction:
    """Return the previous row's value (``lag``), or null for the first row."""
    return SlicedWindowFunction(
        lambda sort_key: F.max_by(column, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        lambda window, carry: F.call_function("lag", column, F.lit(1), carry).over(
            window
        ),
    )


def lead(column: str | Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for the last row."""
    return SlicedWindowFunction(
        lambda sort_key: F.min_by(column, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        lambda window, carry: F.call_function("lead", column, F.lit(1), carry).over(
            window
        ),
    )


def preceding_max(column: str | Column) -> SlicedWindowFunction:
    """Return the maximum over all preceding rows, ignoring nulls."""
    return SlicedWindowFunction(
        lambda _: F.max(column),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda window, carry: F.greatest(
            F.max(column).over(_preceding_frame(window)), carry
        ),
    )


def running_sum(column: str | Column) -> SlicedWindowFunction:
    """Return the cumulative sum including the current row, treating nulls as 0."""
    return SlicedWindowFunction(
        lambda _: F.sum(column),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda window, carry: _coalesce_zero(
            F.sum(column).over(_cumulative_frame(window))
        )
        + _coalesce_zero(carry),
    )


def row_number() -> SlicedWindowFunction:
    """Return the 1-based row number within each key, as a long."""
    return SlicedWindowFunction(
        lambda _: F.count("*"),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda window, carry: F.row_number().over(window).cast("long")
        + _coalesce_zero(carry),
    )


def total(column: str | Column) -> SlicedWindowFunction:
    """Return the sum over all rows with the same key."""
    return SlicedWindowFunction(
        lambda _: F.sum(column),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda window, carry: F.coalesce(
            carry, F.sum(column).over(_unbounded_frame(window))
        ),
    )


def _coalesce_zero(column: Column) -> Column:
    return F.coalesce(column, F.lit(0))


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, with hot keys sliced.

    Operations chained on one instance share a single shuffle::

        SkewAwareWindow.of(scans, ["shk_id"], ["dt", "seq"]).measure(before=previous("state_id")).rows
    """

    keys: Sequence[str]
    order: Sequence[str]
    _plain: DataFrame
    _sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Create a window, choosing slice boundaries by counting and sampling ``df``.

        If ``df`` is expensive to recompute, pass a cheaper DataFrame with similar skew as ``like``.
        """
        sample = sample_slice_boundaries(df if like is None else like, keys, order)
        sort_key = F.struct(*keys, *order)
        boundaries = (
            []
            if sample is None
            else sample.select(*keys, F.to_json(sort_key)).collect()
        )
        if not boundaries:
            return cls(keys, order, df)
        is_hot = reduce(
            and_,
            [
                null_safe_isin(F.col(key), {row[key] for row in boundaries})
                for key in keys
            ],
        )
        is_hot = F.coalesce(is_hot, F.lit(False))
        sliced = materialize(
            _assign_slice_ids(df.where(is_hot), sort_key, boundaries), "hot-rows"
        )
        return cls(keys, order, df.where(~is_hot), sliced)

    @property
    def rows(self) -> DataFrame:
        if self._sliced is None:
            return self._plain
        return self._plain.unionByName(self._sliced.drop(_SLICE))

    def where(self, condition: Column) -> Self:
        """Filter the rows; subsequent window functions see only those that match."""
        sliced = None if self._sliced is None else self._sliced.where(condition)
        return SkewAwareWindow(
            self.keys, self.order, self._plain.where(condition), sliced
        )

    def measure(self, **functions: SlicedWindowFunction) -> Self:
        """Add a column for each named window function."""

        def build_columns(
            partition_cols: Sequence[str], get_carry: Callable[[str], Column]
        ) -> list[Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*self.order)
            return [
                fn.value(window, get_carry(name)).alias(name)
                for name, fn in functions.items()
            ]

        plain = self._plain.select(
            "*", *build_columns(self.keys, lambda _: F.lit(None))
        )
        if self._sliced is None:
            return SkewAwareWindow(self.keys, self.order, plain)
        sliced_cols = build_columns(
            [*self.keys, _SLICE], lambda name: F.col(f"_carried_{name}")
        )
        sliced = self._with_carries(functions).select(
            *self._sliced.columns, *sliced_cols
        )
        return SkewAwareWindow(self.keys, self.order, plain, sliced)

    def _with_carries(self, functions: dict[str, SlicedWindowFunction]) -> DataFrame:
        partition_cols = [*self.keys, _SLICE]
        sort_key = F.struct(*self.order)
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carries = (
            self._sliced.groupBy(*partition_cols)
            .agg(*[fn.summary(sort_key).alias(name) for name, fn in functions.items()])
            .select(
                *[F.col(name).alias(f"_of_{name}") for name in partition_cols],
                *[
                    fn.carry(F.col(n), window).alias(f"_carried_{n}")
                    for n, fn in functions.items()
                ],
            )
        )
        join_conditions = [
            F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in partition_cols
        ]
        # Safe to broadcast: one row per slice, so a few per shuffle partition at any data size.
        return self._sliced.join(F.broadcast(carries), join_conditions, "left")


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in ascending ``order``, computed in parallel."""
    window = SkewAwareWindow.of(df.withColumn("_all", F.lit(0)), ["_all"], order)
    return window.measure(**{output_col: row_number()}).rows.drop("_all")


def _assign_slice_ids(
    df: DataFrame, sort_key: Column, boundaries: list[Row]
) -> DataFrame:
    """Set each row's slice id to the number of boundaries at or before it, using binary search.

    The search is a single ``aggregate`` over the step sizes. The optimizer would inline a chain of
    columns, tripling the expression size at every step.
    """
    array_type = ArrayType(df.select(sort_key).schema[0].dataType)
    sorted_boundaries = F.sort_array(
        F.from_json(F.lit(f"[{','.join(row[-1] for row in boundaries)}]"), array_type)
    )
    steps = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])
    row_sort_key = F.col("_place")

    def advance(offset: Column, step: Column) -> Column:
        is_at_or_after = row_sort_key >= F.get(sorted_boundaries, offset + step - 1)
        return F.when(is_at_or_after, offset + step).otherwise(offset)

    slice_id = F.aggregate(steps, F.lit(0), advance)
    return df.withColumn("_place", sort_key).withColumn(_SLICE, slice_id).drop("_place")
