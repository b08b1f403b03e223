"""Stateful folds over groups of any size, where each row's result depends on earlier results."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.ordered import (
    SLICE,
    Ordering,
    Previous,
    is_sliced,
    join_slices,
    slice_large_groups,
    target_boundary_count,
    drop_slice_columns,
)

State = tuple[int | None, ...]

# Number of a group's slice ranges that are merged and filtered again in each prefilter pass.
_FAN_IN = 32


@dataclass(frozen=True)
class Fold:
    """A fold whose state is a tuple of integers that each row of a group may update.

    Attributes:
        inputs: Columns passed to `step` after the state.
        state: Names of the state fields. All are None before a group's first row.
        step: Returns the state after a row. It runs in Python workers, so it should be a closure
            that references no module-level names.
    """

    inputs: Sequence[str]
    state: Sequence[str]
    step: Callable[..., State]


def fold_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fold: Fold,
    sieve: Fold | None = None,
) -> DataFrame:
    """Add the fold state after each row. `order_by` must have no ties within a group.

    Large groups are split into slices that are folded in parallel. Each slice's initial state is
    precomputed from the few rows that pass the `sieve` prefilter. This is a second fold that may
    start anywhere in a group. Its last state field is 0 for a row that cannot affect later rows,
    regardless of earlier ones, and 1 otherwise. The input is scanned several times.
    Without `sieve` no group is split, which suits rows that are already prefiltered.
    """
    ordering = Ordering(keys, order_by)
    sliced = slice_large_groups(rows, ordering) if sieve else rows
    if not is_sliced(sliced):
        return _fold_from_empty_state(rows, ordering, fold)

    required_cols = dict.fromkeys(
        (*keys, SLICE, *order_by, *fold.inputs, *sieve.inputs)
    )
    large_groups = sliced.filter(F.col(SLICE).isNotNull()).select(*required_cols)
    state_changes = _fold_from_empty_state(
        _prefilter_slices(large_groups, ordering, sieve), ordering, fold
    )
    last_state = Previous(F.col("_state"))
    initial_states = (
        state_changes.select(
            *keys, SLICE, *order_by, F.struct(*fold.state).alias("_state")
        )
        .unionByName(
            large_groups.select(*keys, SLICE).distinct(), allowMissingColumns=True
        )
        .groupBy(*keys, SLICE)
        .agg(last_state.summary(ordering).alias("_state"))
        .withColumn("_state", last_state.over(Ordering(keys, [SLICE])))
        .select(*keys, SLICE, "_state.*")
    )
    slice_ordering = Ordering([*keys, SLICE], order_by)
    return drop_slice_columns(
        _apply_fold(join_slices(sliced, initial_states, keys), slice_ordering, fold)
    )


def _prefilter_slices(rows: DataFrame, ordering: Ordering, sieve: Fold) -> DataFrame:
    """Filter each slice with `sieve`, then refilter over ranges that grow by `_FAN_IN` times."""
    boundaries_spanned = 1
    while boundaries_spanned < target_boundary_count(rows.sparkSession):
        with_range = rows.withColumn(
            "_stretch", F.floor(F.col(SLICE) / (2 * boundaries_spanned))
        )
        range_ordering = Ordering([*ordering.keys, "_stretch"], ordering.order_by)
        flagged = _fold_from_empty_state(with_range, range_ordering, sieve)
        rows = flagged.filter(F.col(sieve.state[-1]) == 1).select(rows.columns)
        boundaries_spanned *= _FAN_IN
    return rows


def _fold_from_empty_state(
    rows: DataFrame, ordering: Ordering, fold: Fold
) -> DataFrame:
    empty_state = {name: F.lit(None).cast("bigint") for name in fold.state}
    return _apply_fold(rows.withColumns(empty_state), ordering, fold)


def _apply_fold(rows: DataFrame, ordering: Ordering, fold: Fold) -> DataFrame:
    """Replace each group's initial state in the state columns with the state after each row.

    Rows are streamed in sorted Arrow batches, so memory use is independent of group size.
    """
    input_cols = list(fold.inputs)
    state_cols = list(fold.state)
    step = fold.step

    def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            start_flags = batch["_starts_group"].to_pylist()
            initial_states = zip(*(batch[name].to_pylist() for name in state_cols))
            input_rows = zip(*(batch[name].to_pylist() for name in input_cols))
            states = []
            for starts_group, initial_state, row in zip(
                start_flags, initial_states, input_rows
            ):
                state = step(initial_state if starts_group else state, *row)
                states.append(state)
            for name, column in zip(state_cols, zip(*states)):
                index = batch.schema.get_field_index(name)
                batch = batch.set_column(index, name, pa.array(column, pa.int64()))
            yield batch

    flagged = rows.withColumn(
        "_starts_group", F.row_number().over(ordering.so_far) == 1
    )
    sorted_rows = flagged.sortWithinPartitions(*ordering.keys, *ordering.order_by)
    return sorted_rows.mapInArrow(fold_batches, sorted_rows.schema).drop(
        "_starts_group"
    )
