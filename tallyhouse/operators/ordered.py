"""Exact ranks, running sums and lags over groups too large for one task.

A window function processes each group, or the whole table if ungrouped, in a single task. Here the
rows are range-partitioned into evenly sized slices and the window is applied per slice. A group
that spans several slices is then corrected with offsets computed from the preceding ones.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.amounts import zero_if_null
from tallyhouse.sources.scratch import materialize

_SLICE_COL = "_slice"
_GROUP_COL = "_group"


@dataclass(frozen=True)
class _WindowColumn:
    """A column to add. ``combine`` aggregates ``value`` over earlier slices as ``_before_<name>``.

    A rank also gets ``_tail_<name>``: the last value in those slices and the number of tied rows.
    """

    name: str
    result: Column
    combine: Callable[[Column | str], Column]
    value: Column | str
    within: tuple[str, ...] = ()
    ranked_by: str | None = None


@dataclass(frozen=True)
class SlicedOrder:
    """Builder for window columns over sorted groups. Call ``rows`` to get the result."""

    row_count: int
    _is_cut: bool
    _slices: DataFrame
    _window: WindowSpec
    _additions: tuple[_WindowColumn, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> "SlicedOrder":
        """Range-partition ``df``. ``order_by`` must be unique per group; null keys form a group."""
        helper_cols = {
            _SLICE_COL: spark_partition_id(),
            _GROUP_COL: struct(*group_by or [lit(0)]),
        }
        partitioned = df.repartitionByRange(*group_by, *order_by).withColumns(
            helper_cols
        )
        is_split = F.min(_SLICE_COL) < F.max(_SLICE_COL)
        observation = Observation()
        slices = materialize(
            partitioned.observe(
                observation, count("*").alias("rows"), is_split.alias("cut")
            )
        )
        window = Window.partitionBy(_SLICE_COL, _GROUP_COL).orderBy(*order_by)
        return cls(
            observation.get["rows"], bool(observation.get["cut"]), slices, window
        )

    def running_sum(self, name: str, value: Column | str) -> "SlicedOrder":
        """Add the group's running sum of a non-null ``value``, including the current row."""
        slice_sum = F.sum(value).over(
            self._window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._add(
            _WindowColumn(
                name, slice_sum + zero_if_null(f"_before_{name}"), F.sum, value
            )
        )

    def rank(self, name: str, by: str, within: Sequence[str] = ()) -> "SlicedOrder":
        """Add the descending rank of ``by`` in each group, or in each ``within`` subgroup.

        Ties share a rank and leave gaps. The rows must be ordered by ``by`` first, descending.
        """
        slice_rank = F.rank().over(
            Window.partitionBy(_SLICE_COL, _GROUP_COL, *within).orderBy(desc(by))
        )
        rank = slice_rank.cast("long") + zero_if_null(f"_before_{name}")
        if self._is_cut:
            tail = col(f"_tail_{name}")
            rank -= zero_if_null(when(tail["value"].eqNullSafe(col(by)), tail["rows"]))
        return self._add(_WindowColumn(name, rank, F.sum, lit(1), tuple(within), by))

    def previous(self, name: str, value: Column | str) -> "SlicedOrder":
        """Add the previous row's ``value``, which must be non-null and ascending in sort order."""
        lagged = coalesce(lag(value).over(self._window), f"_before_{name}")
        return self._add(_WindowColumn(name, lagged, F.max, value))

    def rows(self) -> DataFrame:
        """Return the rows with all added columns. Columns with the same grouping share one join."""
        df = self._slices
        for within in dict.fromkeys(spec.within for spec in self._additions):
            specs = [spec for spec in self._additions if spec.within == within]
            if not self._is_cut:
                df = df.withColumns(
                    {f"_before_{spec.name}": lit(None) for spec in specs}
                )
                continue
            # Wrap the join key in a struct so that nulls match like any other value.
            group_key = struct(_GROUP_COL, *within).alias("_run")
            offsets = _compute_slice_offsets(self._slices.select("*", group_key), specs)
            # Without subgroups, at most one group continues into each slice: safe to broadcast.
            offsets = offsets if within else broadcast(offsets)
            df = (
                df.select("*", group_key)
                .join(offsets, [_SLICE_COL, "_run"], "left")
                .drop("_run")
            )
        window_cols = (spec.result.alias(spec.name) for spec in self._additions)
        return df.select(*self.source().columns, *window_cols)

    def source(self) -> DataFrame:
        """Return the materialized input, so that other aggregates can avoid recomputing it."""
        return self._slices.drop(_SLICE_COL, _GROUP_COL)

    def _add(self, spec: _WindowColumn) -> "SlicedOrder":
        return replace(self, _additions=(*self._additions, spec))


def _compute_slice_offsets(
    slices: DataFrame, specs: Sequence[_WindowColumn]
) -> DataFrame:
    """Compute the offsets from preceding slices for each slice that continues a ``_run`` group."""
    slice_window = Window.partitionBy("_run").orderBy(_SLICE_COL)
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    partial_aggs = [
        spec.combine(spec.value).alias(f"_part_{spec.name}") for spec in specs
    ]
    offset_cols = {
        f"_before_{spec.name}": spec.combine(f"_part_{spec.name}").over(preceding)
        for spec in specs
    }

    if rank_specs := [spec for spec in specs if spec.ranked_by]:
        by_value = slices.repartition(_SLICE_COL).groupBy(
            _SLICE_COL, "_run", rank_specs[0].ranked_by
        )
        last = F.min(
            struct(col(rank_specs[0].ranked_by).alias("value"), "_rows")
        ).alias("_last")
        totals = (
            spec.combine(f"_part_{spec.name}").alias(f"_part_{spec.name}")
            for spec in specs
        )
        tie_window = Window.partitionBy("_run", "_last.value").orderBy(_SLICE_COL)
        summaries = (
            by_value.agg(count("*").alias("_rows"), *partial_aggs)
            .groupBy(_SLICE_COL, "_run")
            .agg(last, *totals)
            .repartition("_run")
            .withColumn("_tied", F.sum("_last._rows").over(tie_window))
        )
        tail = lag(struct("_last.value", col("_tied").alias("rows"))).over(slice_window)
        offset_cols |= {f"_tail_{spec.name}": tail for spec in rank_specs}
    else:
        summaries = slices.groupBy(_SLICE_COL, "_run").agg(*partial_aggs)
    offsets = summaries.withColumns(
        offset_cols | {"_after": lag(_SLICE_COL).over(slice_window)}
    )
    return offsets.filter(isnotnull("_after")).select(_SLICE_COL, "_run", *offset_cols)
