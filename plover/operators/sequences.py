"""Ordered computations within groups that stay parallel when one group is huge.

A window function ``partitionBy(group).orderBy(...)`` sends every row of a group to one
task. When one account or one language holds a large share of all rows, that task becomes
the whole job. :func:`prefix_sums` instead range-partitions the rows by (group, order), so
a hot group is cut into many consecutive slices processed in parallel. Each slice computes
its own running sums; the sums of the earlier slices of the same group (one small row per
slice and group) are then added as a carry.

Spark samples the bounds of the slices anew for every plan that asks for them. So the sliced
rows are checkpointed once, and both the running values and the per-slice totals read that
copy: every row and its carry agree on the slice numbering, whatever columns a caller selects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "_slice"


def _sliced(df: DataFrame, keys: Sequence[str], partitions: int | None) -> DataFrame:
    """The rows in order of ``keys``, each with the number of its slice, stored once."""
    ranged = df.repartitionByRange(_partitions(df, partitions), *[F.col(c).asc_nulls_last() for c in keys])
    return ranged.withColumn(_PID, F.spark_partition_id()).checkpoint()


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _add(local: Column, carry: Column) -> Column:
    """local + carry where a null means 'no value yet'; null only when both are null."""
    return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    )


_KINDS = {
    "sum": (F.sum, _add),
    "max": (F.max, lambda local, carry: F.greatest(local, carry)),
}


def prefix_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: dict[str, Column],
    partitions: int | None = None,
    how: str = "sum",
    exclusive: bool = False,
) -> DataFrame:
    """Add running sums (or maxima, ``how="max"``) of ``sums`` (name → column) within each group.

    The running value covers the rows up to and including the current one, or only the
    rows before it when ``exclusive``. ``order`` should order the rows of a group totally
    (end it with a unique column) for the result not to depend on partitioning. Null inputs
    are skipped, and a running value is null until the group's first non-null input, as a
    window ``sum``/``max`` is.
    """
    group, order = list(group), list(order)
    agg, combine = _KINDS[how]
    sliced = _sliced(df, group + order, partitions)
    upto = -1 if exclusive else 0
    in_slice = Window.partitionBy(_PID, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = sliced.select("*", *[agg(expr).over(in_slice).alias(f"_l_{n}") for n, expr in sums.items()])
    totals = sliced.groupBy(_PID, *group).agg(*[agg(expr).alias(f"_t_{n}") for n, expr in sums.items()])
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        F.col(_PID).alias("_k_pid"),
        *[F.col(c).alias(f"_k_{c}") for c in group],
        *[agg(f"_t_{n}").over(earlier).alias(f"_c_{n}") for n in sums],
    )
    cond = [F.col(_PID) == F.col("_k_pid")] + [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in group]
    joined = local.join(carry, on=cond, how="left")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[combine(F.col(f"_l_{n}"), F.col(f"_c_{n}")).alias(n) for n in sums],
    )
    if how == "sum":
        out = out.select(*[F.col(c) for c in df.columns], *[F.col(n).cast("bigint").alias(n) for n in sums])
    return out


def merge_intervals(
    df: DataFrame, group: Sequence[str], start: str, end: str, gap_seconds: int, order: Sequence[str] = ()
) -> DataFrame:
    """Number the merged runs of intervals within each group: ``_run`` (1, 2, ...).

    Intervals sorted by start belong to one run while each starts less than ``gap_seconds``
    after the latest end seen so far in the group. The latest end is an exclusive running
    maximum and the run number a running count of run starts, both from
    :func:`prefix_sums`, so a group with a huge number of intervals is spread over many
    tasks. ``order`` adds tie-break columns after ``start`` and ``end``.
    """
    keys = [start, end, *order]
    seen = prefix_sums(df, group, keys, {"_seen": F.unix_micros(end)}, how="max", exclusive=True)
    starts_run = F.col("_seen").isNull() | (F.unix_micros(start) >= F.col("_seen") + F.lit(gap_seconds * 1_000_000))
    flagged = seen.withColumn("_starts", starts_run.cast("bigint")).drop("_seen")
    runs = prefix_sums(flagged, group, keys, {"_run": F.col("_starts")})
    return runs.drop("_starts")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where a null key matches a null key; keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"_r_{c}" for c in keys])


def previous_values(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: dict[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each row, ``values`` (name → column) taken from the previous row of its group.

    The first row of a group gets nulls. As in :func:`prefix_sums`, rows are range-partitioned
    so one huge group spans many slices; the first row of a slice takes the value carried
    from the last row of the same group in the nearest earlier slice (one small row per
    slice and group). ``order`` must order a group's rows totally.
    """
    group, order = list(group), list(order)
    sliced = _sliced(df, group + order, partitions)
    in_slice = Window.partitionBy(_PID, *group).orderBy(*order)
    local = sliced.select(
        "*",
        F.row_number().over(in_slice).alias("_pos"),
        *[F.lag(c).over(in_slice).alias(f"_p_{n}") for n, c in values.items()],
    )
    last = sliced.groupBy(_PID, *group).agg(
        *[F.max_by(c, F.struct(*order)).alias(f"_z_{n}") for n, c in values.items()]
    )
    earlier = Window.partitionBy(*group).orderBy(_PID)
    carry = last.select(
        F.col(_PID).alias("_k_pid"),
        *[F.col(c).alias(f"_k_{c}") for c in group],
        *[F.lag(f"_z_{n}").over(earlier).alias(f"_c_{n}") for n in values],
    )
    cond = [F.col(_PID) == F.col("_k_pid")] + [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in group]
    joined = local.join(carry, on=cond, how="left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("_pos") == 1, F.col(f"_c_{n}")).otherwise(F.col(f"_p_{n}")).alias(n) for n in values],
    )
