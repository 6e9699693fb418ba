"""Running-total carton allocation, the core of every replenishment job.

Cartons of an item are ranked (by location, then carton id, then quantity so
that the rank is total) and a running total of their quantity is kept.  A
carton is pulled while the stock already counted covers less than the need:

* ``cover``: pull while ``prior + covered <= need``, where ``prior`` is the
  running total before this carton and ``covered`` is stock the job already
  counts (pick face, optionally staging).  An exact cover pulls one more carton,
  as the floor's sheet does.
* ``within``: pull while ``running_total <= need``, and always the first carton.

Ranks and running totals are computed per (item, location bucket) and stitched
together with per-bucket offsets, so even an item with a large share of all
cartons is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK_ORDER = ("location_id", "hu_id", "actual_qty")


def ordered_running(
    df: DataFrame,
    by: Sequence[str],
    coarse: Column,
    order: Sequence[Column],
    value: str | None = None,
    rank_col: str = "pull_rank",
    total_col: str = "running_total",
    next_of: str | None = None,
) -> DataFrame:
    """Row number and inclusive running sum of ``value`` per ``by`` group, in ``order``.

    ``coarse`` must never decrease along ``order`` (a prefix of the leading
    sort key, the hour of a timestamp).  Each group is cut into coarse buckets:
    the window runs per (group, bucket), and bucket offsets come from a prefix
    over per-bucket totals, which are few.  A group holding a large share of
    the rows (one promotional item) is therefore spread over many tasks instead
    of being sorted by one.

    ``next_of`` names the leading sort column (ascending, NULLs first); when given, ``next_<column>``
    holds its value on the following row of the group (NULL on the last row).
    Inside a bucket that is the next row; the last row of a bucket takes the
    smallest value of the next non-empty bucket.
    """
    part = [*by, "_coarse"]
    rows = df.withColumn("_coarse", coarse)
    aggregates = [F.count(F.lit(1)).alias("_rows")]
    if value is not None:
        aggregates.append(F.sum(value).alias("_sum"))
    if next_of is not None:
        # The leading column sorts ascending with NULLs first: a bucket holding a NULL starts with it.
        first = F.when(F.count(next_of) < F.count(F.lit(1)), F.lit(None)).otherwise(F.min(next_of))
        aggregates.append(first.alias("_first"))
    buckets = rows.groupBy(*part).agg(*aggregates)
    earlier = Window.partitionBy(*by).orderBy(F.col("_coarse").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = [F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before")]
    if value is not None:
        offset_cols.append(F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0)).alias("_sum_before"))
    if next_of is not None:
        following = Window.partitionBy(*by).orderBy(F.col("_coarse").asc_nulls_first())
        offset_cols.append(F.lead("_first").over(following).alias("_next_bucket"))
    # Offsets are joined back null-safely: a NULL item or bucket is a group too.
    keys = [f"_key{i}" for i in range(len(part))]
    offsets = buckets.select(*[F.col(c).alias(k) for c, k in zip(part, keys)], *offset_cols)
    within = Window.partitionBy(*part).orderBy(*order)
    rows = rows.withColumn("_rank", F.row_number().over(within))
    if next_of is not None:
        rows = rows.withColumns({"_next": F.lead(next_of).over(within),
                                 "_has_next": F.lead(F.lit(True)).over(within)})
    if value is not None:
        rows = rows.withColumn("_run", F.sum(value).over(within.rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)))
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(part, keys)]
    out = rows.join(offsets, same, "inner").drop(*keys)
    out = out.withColumn(rank_col, (F.col("_rank") + F.col("_rows_before")).cast("int"))
    if value is not None:
        out = out.withColumn(total_col, F.col("_run") + F.col("_sum_before"))
    if next_of is not None:
        out = out.withColumn(
            f"next_{next_of}", F.when(F.col("_has_next").isNotNull(), F.col("_next")).otherwise(F.col("_next_bucket"))
        )
    return out.drop("_coarse", "_rank", "_run", "_rows_before", "_sum_before", "_next", "_has_next", "_next_bucket")


def next_values(df: DataFrame, by: Sequence[str], coarse: Column, order: Sequence[Column], columns: dict[str, str]) -> DataFrame:
    """Adds, per row, the smallest value that each of ``columns`` has on this or a later row of its ``by`` group.

    ``columns`` maps a column to the name of its result.  Groups are cut into ``coarse`` buckets as in
    ``ordered_running``: what lies beyond a row's bucket comes from the buckets' own minima.
    """
    part = [*by, "_coarse"]
    rows = df.withColumn("_coarse", coarse)
    ahead = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy(*by).orderBy(F.col("_coarse").asc_nulls_first()).rowsBetween(1, Window.unboundedFollowing)
    buckets = rows.groupBy(*part).agg(*[F.min(c).alias(f"_{name}") for c, name in columns.items()])
    keys = [f"_key{i}" for i in range(len(part))]
    beyond = buckets.select(*[F.col(c).alias(k) for c, k in zip(part, keys)],
                            *[F.min(f"_{name}").over(later).alias(f"_{name}") for name in columns.values()])
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(part, keys)]
    near = rows.withColumns({name: F.min(c).over(ahead) for c, name in columns.items()})
    out = near.join(beyond, same, "inner").withColumns({n: F.least(n, f"_{n}") for n in columns.values()})
    return out.drop(*keys, "_coarse", *[f"_{n}" for n in columns.values()])


def rank_cartons(
    candidates: DataFrame,
    order: Sequence[str] = RANK_ORDER,
    by: str = "item_number",
    coarse_chars: int = 6,
) -> DataFrame:
    """Adds ``pull_rank`` (from 1) and the inclusive ``running_total`` per item.

    The leading sort key is a location id, so its first ``coarse_chars``
    characters bucket an item's cartons (see ``ordered_running``).
    """
    columns = [F.col(c).asc_nulls_first() for c in order]
    coarse = F.substring(F.col(order[0]), 1, coarse_chars)
    return ordered_running(candidates, [by], coarse, columns, value="actual_qty")


def first_per_key(df: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ``order`` (ascending, NULLs first), by a grouped minimum of a struct.

    A grouped aggregate combines on the map side, so a key with a large share of
    the rows costs one partial minimum per task rather than one sorted group.
    """
    rest = [c for c in df.columns if c not in by and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*by).agg(best).select(*by, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])


def pull_condition(need: Column, covered: Column | None = None, mode: str = "cover", first_always: bool = False) -> Column:
    prior = F.col("running_total") - F.col("actual_qty")
    if mode == "cover":
        cond = prior + (covered if covered is not None else F.lit(0.0)) <= need
    elif mode == "within":
        cond = F.col("running_total") <= need
    else:
        raise ValueError(f"unknown allocation mode {mode!r}")
    if first_always:
        cond = cond | (F.col("pull_rank") == 1)
    return cond


def allocate_cartons(
    candidates: DataFrame,
    need: Column,
    covered: Column | None = None,
    mode: str = "cover",
    first_always: bool = False,
    order: Sequence[str] = RANK_ORDER,
) -> DataFrame:
    """Rank the candidates per item and keep the cartons to pull (see module doc)."""
    ranked = rank_cartons(candidates, order)
    return ranked.filter(pull_condition(need, covered, mode, first_always))


def replen_priority(pm_qty: Column, need: Column, expedited_orders: Column) -> Column:
    """Critical when the pick face is short and an expedited order waits; Urgent when short; Demand when exact."""
    return (
        F.when((pm_qty < need) & (expedited_orders > 0), "Critical")
        .when(pm_qty < need, "Urgent")
        .when(pm_qty == need, "Demand")
        .otherwise("Proactive")
    )
