"""Insert-if-absent with multiple unique constraints, equivalent to inserting rows one at a time.

A skipped row doesn't block later rows, so keeping only the first row per value would drop valid
rows. Instead, each pass accepts the rows whose outcome no longer depends on an earlier row, then
drops the rows that conflict with them.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.operators.joins import anti_join, lookup_join, union_all
from tallyhouse.sources.scratch import materialize, materialize_counted

_POSITION_COL = "_place"


def _drop_conflicts(
    df: DataFrame, existing: DataFrame, unique_cols: Sequence[str]
) -> DataFrame:
    for column in unique_cols:
        df = anti_join(df, existing, column)
    return df


def _with_unique_claims(pending: DataFrame, unique_cols: Sequence[str]) -> DataFrame:
    """Add ``claims``: each non-null unique key value, and whether this row is the first with it."""
    df, claims = pending, []
    for column in unique_cols:
        first_position_col = f"_first_{column}"
        first_positions = pending.groupBy(column).agg(
            F.min(_POSITION_COL).alias(first_position_col)
        )
        df = lookup_join(df, first_positions, column, how="left")
        claim = struct(
            concat(lit(f"{column}="), col(column).cast("string")).alias("value"),
            (col(first_position_col) == col(_POSITION_COL)).alias("leads"),
        )
        claims.append(when(isnotnull(column), claim))
    return df.select(*pending.columns, array_compact(array(*claims)).alias("claims"))


def _filter_uncontested_rows(claiming: DataFrame) -> DataFrame:
    """Keep rows that are the first occurrence of all their key values (usually nearly all rows)."""
    return claiming.filter(~array_contains("claims.leads", False))


def _resolve_conflicts_in_order(claiming: DataFrame) -> DataFrame:
    """Return rows guaranteed to be inserted, scanning sorted range partitions in parallel.

    Each task resolves all conflicts local to its partition, so even a long chain of conflicts
    takes no more passes than there are partitions.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        available_values, inserted_values = set(), set()

        def try_insert(claims: list[dict]) -> bool:
            values = {claim["value"] for claim in claims}
            available_values.update(
                claim["value"] for claim in claims if claim["leads"]
            )
            if values & inserted_values:
                return False
            can_insert = values <= available_values
            available_values.difference_update(values)
            inserted_values.update(values if can_insert else ())
            return can_insert

        for batch in batches:
            yield batch.filter(
                [try_insert(claims) for claims in batch["claims"].to_pylist()]
            )

    partitioned = claiming.repartitionByRange(_POSITION_COL).sortWithinPartitions(
        _POSITION_COL
    )
    return partitioned.mapInArrow(resolve_partition, claiming.schema)


def filter_insertable_rows(
    candidates: DataFrame,
    existing: DataFrame,
    unique_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the candidates that would be inserted if processed in ``order_cols`` order.

    A candidate is skipped if any of its ``unique_cols`` values appears in ``existing`` or in a
    previously accepted candidate. Nulls never conflict.
    """
    eligible = materialize(_drop_conflicts(candidates, existing, unique_cols))
    pending = eligible.select(struct(*order_cols).alias(_POSITION_COL), *unique_cols)
    accepted = []
    while True:
        resolve = _resolve_conflicts_in_order if accepted else _filter_uncontested_rows
        accepted.append(
            materialize(
                resolve(_with_unique_claims(pending, unique_cols)).drop("claims")
            )
        )
        pending, pending_count = materialize_counted(
            _drop_conflicts(pending, accepted[-1], [_POSITION_COL, *unique_cols])
        )
        if pending_count == 0:
            accepted_positions = union_all(accepted).select(f"{_POSITION_COL}.*")
            return eligible.join(
                accepted_positions, list(order_cols), "left_semi"
            ).select(*candidates.columns)
