"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of the corpus rules: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"

HOT_KEY_PARTS = 32

#: Bytes of text that a Python worker works on at once; it bounds memory, not results.
PART_BYTES = 1 << 22


def with_only(df: DataFrame, *names: str) -> DataFrame:
    """``df`` cut to the named columns, whatever else it carries."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def in_parts(batches: Iterator[pa.Array], size: int = PART_BYTES) -> Iterator[pa.Array]:
    """All rows of ``batches`` in order, in parts of about ``size`` bytes.

    After each part Arrow gives back the memory it has freed: a Python worker outlives its task and would otherwise
    hold that memory through all later ones.
    """
    for batch in batches:
        rows = max(1, len(batch) * size // max(1, batch.nbytes))
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
            pa.default_memory_pool().release_unused()


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    A column used several times inside array functions is otherwise computed again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of characters other than white space in ``text`` (null: none)."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def smallest_id_per_key(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """``rows`` with ``keep_id``, the smallest ``row_id`` among rows of equal ``key``, and their number ``group_size``.

    Every key is split into a fixed number of parts by row id, so a key that holds a third of all rows
    is counted and joined by many tasks; a part's totals are combined from at most that many rows.
    """
    part = F.pmod(F.xxhash64(row_id), F.lit(HOT_KEY_PARTS)).cast("int")
    parted = rows.withColumn("_part", part)
    parts = parted.groupBy(key, "_part").agg(F.min(row_id).alias("_low"), F.count(F.lit(1)).alias("_n"))
    totals = parts.groupBy(key).agg(
        F.min("_low").alias("keep_id"), F.sum("_n").alias("group_size"), F.collect_set("_part").alias("_parts"))
    spread = totals.select(key, "keep_id", "group_size", F.explode("_parts").alias("_part"))
    return parted.join(spread, [key, "_part"]).drop("_part")
