"""Skew-tolerant window functions over ordered groups of any size.

A standard window sends each group to one task, which fails when one customer, id or partition
holds a large share of the table. `add_group_measures` returns the same results, but splits large
groups into slices of roughly equal size. Each slice is its own window partition, and its results
are merged with values from other slices using a table with one summary row per slice.

Slice boundaries are sampled and affect only how the work is partitioned, never the result.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from paysieve.functions.columns import with_column_evaluated_once
from paysieve.functions.times import to_micros
from paysieve.session import shuffle_partitions

SLICE = "_slice"
_SALT = "_salt"

# Groups smaller than this are never sliced.
MIN_SLICE_ROWS_SETTING = "spark.paysieve.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 5_000

# Caps the number of slice boundaries, and therefore of summary rows, regardless of table size.
_MAX_CUTS = 32_768
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Ordering:
    """Window specs for rows partitioned by `keys` and sorted by `order_by`."""

    keys: Sequence[str]
    order_by: Sequence[str]

    @property
    def place(self) -> Column:
        return F.struct(*self.order_by)

    @property
    def so_far(self) -> WindowSpec:
        """Window over the preceding rows, the current row and its ties."""
        return Window.partitionBy(*self.keys).orderBy(*self.order_by)

    @property
    def before(self) -> WindowSpec:
        return self.so_far.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def after(self) -> WindowSpec:
        """Window over the following rows, reversed because look-ahead frames are quadratic in Spark."""
        descending_window = Window.partitionBy(*self.keys).orderBy(
            *map(F.desc, self.order_by)
        )
        return descending_window.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole(self) -> WindowSpec:
        return self.so_far.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )


@dataclass(frozen=True, eq=False)
class Measure(ABC):
    """A window function over `value` that can be computed per slice and then merged."""

    value: Column

    @abstractmethod
    def over(self, rows: Ordering) -> Column:
        """Evaluate the window function within one slice or unsliced group."""

    @abstractmethod
    def summary(self, rows: Ordering) -> Column:
        """Return the partial aggregate that summarizes one slice."""

    def carried(self, summary: Column, slice_ordering: Ordering) -> Column:
        """Compute the value carried into a slice from its group's slice summaries."""
        return type(self)(summary).over(slice_ordering)

    @abstractmethod
    def merge(self, local: Column, carried: Column) -> Column:
        """Merge both values into the group-level result. `carried` is null in an unsliced group."""


class Previous(Measure):
    """The nearest non-null value among preceding rows. The ordering must have no ties."""

    def over(self, rows: Ordering) -> Column:
        return F.last(self.value, ignorenulls=True).over(rows.before)

    def summary(self, rows: Ordering) -> Column:
        return F.max_by(self.value, F.when(self.value.isNotNull(), rows.place))

    def merge(self, local: Column, carried: Column) -> Column:
        return F.coalesce(local, carried)


class Next(Measure):
    """The nearest non-null value among following rows. The ordering must have no ties."""

    def over(self, rows: Ordering) -> Column:
        return F.last(self.value, ignorenulls=True).over(rows.after)

    def summary(self, rows: Ordering) -> Column:
        return F.min_by(self.value, F.when(self.value.isNotNull(), rows.place))

    def merge(self, local: Column, carried: Column) -> Column:
        return F.coalesce(local, carried)


class EarlierMax(Measure):
    """The maximum value among preceding rows. The ordering must have no ties."""

    def over(self, rows: Ordering) -> Column:
        return F.max(self.value).over(rows.before)

    def summary(self, rows: Ordering) -> Column:
        return F.max(self.value)

    def merge(self, local: Column, carried: Column) -> Column:
        return F.greatest(local, carried)


class LaterMin(Measure):
    """The minimum value among following rows. The ordering must have no ties."""

    def over(self, rows: Ordering) -> Column:
        return F.min(self.value).over(rows.after)

    def summary(self, rows: Ordering) -> Column:
        return F.min(self.value)

    def merge(self, local: Column, carried: Column) -> Column:
        return F.least(local, carried)


class RunningSum(Measure):
    """The sum of non-null values up to and including the current row and its ties."""

    def over(self, rows: Ordering) -> Column:
        return F.sum(self.value).over(rows.so_far)

    def summary(self, rows: Ordering) -> Column:
        return F.sum(self.value)

    def carried(self, summary: Column, slice_ordering: Ordering) -> Column:
        total = F.sum(summary)
        return F.when(_is_on_boundary(), total.over(slice_ordering.so_far)).otherwise(
            total.over(slice_ordering.before)
        )

    def merge(self, local: Column, carried: Column) -> Column:
        return F.when(_is_on_boundary(), carried).otherwise(
            F.coalesce(local + carried, local, carried)
        )


class GroupSum(Measure):
    """The sum over the whole group."""

    def over(self, rows: Ordering) -> Column:
        return F.sum(self.value).over(rows.whole)

    def summary(self, rows: Ordering) -> Column:
        return F.sum(self.value)

    def merge(self, local: Column, carried: Column) -> Column:
        return F.coalesce(carried, local)


def add_group_measures(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, partitioned by `keys` and sorted ascending by `order_by`.

    With no keys, the whole table is one group. Sort columns must not be null. The input is
    shuffled once but read several times, so pass a scan or a materialized table.
    """
    ordering = Ordering(keys, order_by)
    return drop_slice_columns(
        add_slice_measures(slice_large_groups(rows, ordering), ordering, **measures)
    )


def add_slice_measures(
    sliced: DataFrame, ordering: Ordering, **measures: Measure
) -> DataFrame:
    """Add measures to the result of `slice_large_groups`.

    The slice columns are kept, so callers can filter and add more measures without another shuffle.
    """
    if not is_sliced(sliced):
        return sliced.withColumns(
            {name: measure.over(ordering) for name, measure in measures.items()}
        )

    slice_ordering = Ordering(ordering.keys, [SLICE])
    carried = (
        sliced.filter(F.col(SLICE).isNotNull())
        .groupBy(*ordering.keys, SLICE)
        .agg(
            *(
                measure.summary(ordering).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: measure.carried(F.col(name), slice_ordering)
                for name, measure in measures.items()
            }
        )
        .select(*ordering.keys, SLICE, F.struct(*measures).alias("_carried"))
    )
    local_ordering = Ordering([*ordering.keys, SLICE, _SALT], ordering.order_by)
    results = {
        name: measure.merge(measure.over(local_ordering), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        join_slices(sliced, carried, ordering.keys)
        .withColumns(results)
        .drop("_carried")
    )


def add_trailing_sums(
    rows: DataFrame, keys: Sequence[str], lookback: timedelta, **terms: Column
) -> DataFrame:
    """Sum integer terms per group over the trailing window `(event_time - lookback, event_time]`.

    A sliding frame would re-aggregate the whole window for every row. Instead, each row emits a
    positive delta at its event time and a negative delta `lookback` later, so a single running sum
    produces all results.
    """
    non_key_columns = [name for name in rows.columns if name not in keys]
    is_addition = F.col("_sign") == 1
    deltas = rows.withColumn("_sign", F.explode(F.lit([1, -1]))).select(
        *keys,
        (
            F.unix_micros("event_time")
            + F.when(is_addition, 0).otherwise(to_micros(lookback))
        ).alias("_moment"),
        F.when(is_addition, F.struct(*non_key_columns)).alias("_row"),
        F.hash(*non_key_columns).alias("_tells_ties_apart"),
        *((term * F.col("_sign")).alias(name) for name, term in terms.items()),
    )
    running_sums = {name: RunningSum(F.col(name)) for name in terms}
    with_sums = add_group_measures(deltas, keys, ["_moment"], **running_sums)
    return with_sums.filter(F.col("_row").isNotNull()).select(*keys, "_row.*", *terms)


def slice_large_groups(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Add a `SLICE` index that increases in sort order within large groups and is null elsewhere.

    Rows between two boundaries get an even index, and rows exactly on a boundary get the odd index
    in between. If no group is large, the input is returned unchanged.
    """
    position = F.struct(
        F.xxhash64(F.lit(0), *ordering.keys).alias("_group"), *ordering.order_by
    )
    boundary_info = _find_slice_boundaries(rows.select(position.alias("position")))
    if boundary_info is None:
        return rows
    boundaries, boundary_count = boundary_info

    # Binary search, one projection per step, for the number of boundaries at or before the row.
    row_position = F.col("_position")
    search_index = F.col("_passed")
    indexed = rows.withColumns({"_position": position, "_passed": F.lit(0)})
    for step in (1 << power for power in reversed(range(boundary_count.bit_length()))):
        should_advance = F.get(boundaries, search_index + step - 1) <= row_position
        indexed = indexed.withColumn(
            "_passed",
            F.when(should_advance, search_index + step).otherwise(search_index),
        )

    lower_bound = F.get(boundaries, search_index - 1)
    upper_bound = F.get(boundaries, search_index)
    in_sliced_group = (lower_bound["_group"] == row_position["_group"]) | (
        upper_bound["_group"] == row_position["_group"]
    )
    slice_index = F.when(
        in_sliced_group,
        2 * search_index - lower_bound.eqNullSafe(row_position).cast("int"),
    )
    # Rows on a boundary all tie and get their result from the summaries alone, so they can be salted.
    salt = F.when(
        _is_on_boundary(), F.pmod(F.xxhash64(*rows.columns), F.lit(_MAX_CUTS))
    )
    return with_column_evaluated_once(indexed, SLICE, slice_index).select(
        *rows.columns, SLICE, salt.alias(_SALT)
    )


def target_boundary_count(spark: SparkSession) -> int:
    """Return the target number of slice boundaries for a large table: a few per task, up to a cap."""
    return min(_MAX_CUTS, _SLICES_PER_TASK * shuffle_partitions(spark))


def is_sliced(rows: DataFrame) -> bool:
    return SLICE in rows.columns


def drop_slice_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(SLICE, _SALT)


def join_slices(
    sliced: DataFrame, per_slice: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join each row to its slice's row in `per_slice`.

    `per_slice` is broadcast: it has at most three rows per boundary, and the number of boundaries
    is capped.
    """
    aliases = {name: f"_of_{name}" for name in (*keys, SLICE)}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    lookup = F.broadcast(per_slice.withColumnsRenamed(aliases))
    return sliced.join(lookup, join_conditions, "left").drop(*aliases.values())


def _find_slice_boundaries(positions: DataFrame) -> tuple[Column, int] | None:
    """Return the sorted boundaries as an array column with their count, or None if there are none."""
    spark = positions.sparkSession
    row_count = positions.count()
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS))
    )
    slice_rows = max(min_slice_rows, row_count // target_boundary_count(spark))
    if row_count <= slice_rows:
        return None

    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    rank = F.row_number().over(
        Window.partitionBy("position._group").orderBy("position")
    )
    boundaries = (
        positions.sample(stride / slice_rows, seed=0)
        .withColumn("rank", rank)
        .filter(F.col("rank") % stride == 0)
        .agg(F.sort_array(F.collect_set("position")).alias("cuts"))
        .toArrow()
    )
    boundary_count = len(boundaries["cuts"][0])
    return (
        (spark.createDataFrame(boundaries).scalar(), boundary_count)
        if boundary_count
        else None
    )


def _is_on_boundary() -> Column:
    return F.col(SLICE) % 2 == 1
