"""Skew-tolerant window functions over groups of any size.

A standard window sorts an entire group in one task. This module first splits large groups into slices. Each function
runs as a standard window within each slice, and the cross-slice state (such as the previous value or running total) is
computed from one summary row per slice and broadcast. If there are no large groups, the plan is a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from waymark.primitives.slicing import SLICE_COL, SlicingPlan, plan_slices
from waymark.runtime import materialize

_WindowExprBuilder = Callable[[str, WindowSpec], Column]


class _SlicedWindowFunction(NamedTuple):
    """A window function in four stages: per-slice window, slice summary, window over the summaries, and combine."""

    within_slice: _WindowExprBuilder
    summarise: Callable[[Column], Column]
    across_slices: _WindowExprBuilder
    combine: Callable[[Column, Column], Column]


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sized_by: DataFrame | None = None,
) -> "OrderedGroups":
    """Group rows by ``keys`` and sort each group by ``order``, ascending with nulls first.

    Detecting large groups scans ``df``. If it is expensive to compute, pass as ``sized_by`` a cheaper DataFrame with
    the same key and order columns whose groups are at least as large, such as the input to a join.
    """
    return OrderedGroups.of(
        df, plan_slices(df if sized_by is None else sized_by, keys, order)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows in ordered groups. Chained methods add columns and share one shuffle; ``rows`` returns the result."""

    _rows: DataFrame
    slicing: SlicingPlan
    _is_shuffled: bool = False

    @classmethod
    def of(cls, df: DataFrame, slicing: SlicingPlan) -> "OrderedGroups":
        """Group rows using an existing slicing plan."""
        return cls(slicing.assign(df), slicing)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(SLICE_COL)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Subsequent methods see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> "OrderedGroups":
        """Add columns computed from row-level expressions."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def join(self, groups: DataFrame) -> "OrderedGroups":
        """Inner join a group-level DataFrame on the group keys, using the slice number as a salt."""
        if self.slicing.cuts:
            # Large groups are identified by their key hash, which is type-dependent, so the key types must match.
            cast_keys = {
                key: F.col(key).try_cast(self._rows.schema[key].dataType)
                for key in self.slicing.keys
            }
            groups = self.slicing.repeat(groups.withColumns(cast_keys))
        return replace(self, _rows=self._rows.join(groups, self._part))

    def regroup(self, df: DataFrame, order: Sequence[str]) -> "OrderedGroups":
        """Group a derived DataFrame by the same keys with a new sort order. Only large groups are resampled."""
        if not self.slicing.cuts:
            return OrderedGroups.of(df, SlicingPlan(self.slicing.keys, order))
        df = materialize(df)
        return build_ordered_groups(
            df, self.slicing.keys, order, sized_by=df.where(self.slicing.is_large())
        )

    def previous(self, *columns: str) -> "OrderedGroups":
        """Add ``prev_<column>``: the nearest non-null value in a preceding row."""
        return self.around(columns, ())

    def following(self, *columns: str) -> "OrderedGroups":
        """Add ``next_<column>``: the nearest non-null value in a following row."""
        return self.around((), columns)

    def around(
        self, lag_cols: Sequence[str], lead_cols: Sequence[str]
    ) -> "OrderedGroups":
        """Apply :meth:`previous` and :meth:`following` together, summarising large groups only once."""
        lag_fn = _SlicedWindowFunction(
            _lag_non_null, self._last_value, _lag_non_null, F.coalesce
        )
        lead_fn = _SlicedWindowFunction(
            _lead_non_null, self._first_value, _lead_non_null, F.coalesce
        )
        columns = {f"prev_{name}": (F.col(name), lag_fn) for name in lag_cols}
        return self._add(
            columns | {f"next_{name}": (F.col(name), lead_fn) for name in lead_cols}
        )

    def first(self, column: str) -> "OrderedGroups":
        """Add ``first_<column>``: the first non-null value up to and including the current row."""
        first_fn = _SlicedWindowFunction(
            _running_first,
            self._first_value,
            _preceding_first,
            lambda x, acc: F.nvl(acc, x),
        )
        return self._add({f"first_{column}": (F.col(column), first_fn)})

    def max_before(self, **values: Column) -> "OrderedGroups":
        """Add the maximum over all preceding rows, which is null for the first row of a group."""
        max_fn = _SlicedWindowFunction(
            _preceding_max, F.max, _preceding_max, F.greatest
        )
        return self._add({name: (value, max_fn) for name, value in values.items()})

    def running_sum(self, **values: Column) -> "OrderedGroups":
        """Add the cumulative sum up to and including the current row. Nulls count as 0."""
        sum_fn = _SlicedWindowFunction(
            _running_sum, F.sum, _preceding_sum, lambda x, acc: x + F.zeroifnull(acc)
        )
        return self._add(
            {name: (F.zeroifnull(value), sum_fn) for name, value in values.items()}
        )

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group. Unlike ``row_number``, the result is a 64-bit integer."""
        return self.running_sum(**{name: F.lit(1)})

    @property
    def _part(self) -> list[str]:
        return (
            [*self.slicing.keys, SLICE_COL]
            if self.slicing.cuts
            else list(self.slicing.keys)
        )

    def _add(
        self, columns: dict[str, tuple[Column, _SlicedWindowFunction]]
    ) -> "OrderedGroups":
        """Add each column by combining a window within the slice with a window over the slice summaries."""
        values = {name: value for name, (value, _) in columns.items()}
        functions = [(name, fn) for name, (_, fn) in columns.items()]
        df, partition_cols = self._rows, self._part
        if self.slicing.cuts and not self._is_shuffled:
            # Force a shuffle: existing partitioning by the keys alone would satisfy the window and keep the skew.
            df = df.repartition(*partition_cols)
        slice_window = Window.partitionBy(*partition_cols).orderBy(*self.slicing.order)
        df = df.withColumns(values).withColumns(
            {name: fn.within_slice(name, slice_window) for name, fn in functions}
        )
        if not self.slicing.cuts:
            return replace(self, _rows=df)

        slices = self._rows.where(self.slicing.is_large()).groupBy(*partition_cols)
        summaries = slices.agg(
            *(fn.summarise(values[name]).alias(name) for name, fn in functions)
        )
        summary_window = Window.partitionBy(*self.slicing.keys).orderBy(SLICE_COL)
        carry_struct = F.struct(
            *(
                fn.across_slices(name, summary_window).alias(name)
                for name, fn in functions
            )
        )
        carry_df = summaries.select(
            F.struct(*partition_cols).alias("_part"), carry_struct.alias("_carried")
        )
        df = df.join(
            F.broadcast(carry_df), F.struct(*partition_cols) == F.col("_part"), "left"
        )
        df = df.withColumns(
            {
                name: fn.combine(F.col(name), F.col("_carried")[name])
                for name, fn in functions
            }
        )
        return replace(self, _rows=df.drop("_part", "_carried"), _is_shuffled=True)

    def _first_value(self, value: Column) -> Column:
        return F.min_by(value, F.when(value.isNotNull(), F.struct(*self.slicing.order)))

    def _last_value(self, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*self.slicing.order)))


def _lag_non_null(name: str, window: WindowSpec) -> Column:
    return F.expr(f"lag(`{name}`) IGNORE NULLS").over(window)


def _lead_non_null(name: str, window: WindowSpec) -> Column:
    return F.expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _running_first(name: str, window: WindowSpec) -> Column:
    return F.first(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _preceding_first(name: str, window: WindowSpec) -> Column:
    return F.first(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _preceding_max(name: str, window: WindowSpec) -> Column:
    return F.max(name).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _running_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _preceding_sum(name: str, window: WindowSpec) -> Column:
    return F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
