"""How text filters interact: what each removes in every order in which they could be applied.

Documents are read as a stream of files in micro-batches.  Every document gets a mask of the filters it fails;
per part of the corpus, counters hold how many documents have each mask, which is all that any order of the filters
needs.  Whether a document repeats an earlier one depends on documents of any other file, so for every distinct
text the smallest id seen so far is kept: its rows count as first, all others as copies.  When a smaller id arrives
later, the rows that counted as first until then are taken back from their counter and counted as copies.

State and counters are tables with a partition per micro-batch.  A batch reads the partitions before its own and
replaces its own, so that one run again after a failure changes nothing.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletry.llm.common import let, words_of

#: The filters, in the order of their bits in a mask.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

#: A text's smallest id with the rows that have it, as ``kinds``: how many of each part, mask and labels.
KIND = "struct<part: string, mask: int, good: boolean, toxic: boolean, n: bigint>"
FIRSTS = f"key binary, doc_id bigint, kinds array<{KIND}>, batch bigint"
COUNTERS = "part string, mask int, good boolean, toxic boolean, n bigint, batch bigint"


def failed_filters(text: Column) -> Column:
    """The bits of the filters that a text fails by itself.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: over 3 percent of the characters are
    capital letters A to Z.  D: holds one of ``#$%&*|``.
    """
    def judge(words: Column) -> Column:
        n = F.size(words)
        capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
        fails = [n < 200, F.size(F.array_distinct(words)) * 100 < n * 50, capitals * 100 > F.length(text) * 3,
                 text.rlike(r"[#$%&*|]")]
        return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))

    return let(words_of(text), judge)


def _stored(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """A table's partitions of the batches before ``before`` (default: all)."""
    if before == 0:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(folder)
    return rows if before is None else rows.where(F.col("batch") < before)


def _count_batch(docs: DataFrame, labels: DataFrame, folder: str, batch: int) -> None:
    """Add one micro-batch of ``docs`` to the state and the counters under ``folder``."""
    spark = docs.sparkSession
    seen, firsts, counters = (os.path.join(folder, name) for name in ("seen", "firsts", "counters"))
    text = F.coalesce("text", F.lit(""))
    # Texts are read once; what follows works on their digests and masks.
    docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("key"),
                failed_filters(text).alias("mask")).write.mode("overwrite").parquet(f"{seen}/batch={batch}")
    kind = ["part", "mask", "good", "toxic"]
    rows = (
        spark.read.parquet(f"{seen}/batch={batch}").join(labels, "doc_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
        .groupBy("key", "doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    )
    # The smallest id is combined within each task first, so a text with many copies reaches no task whole.
    lowest = rows.where("doc_id is not null").groupBy("key", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct(*kind, "n"))).alias("kinds")
    ).groupBy("key").agg(F.min(F.struct("doc_id", "kinds")).alias("new"))
    known = _stored(spark, firsts, FIRSTS, batch).groupBy("key").agg(F.max(F.struct("batch", "doc_id", "kinds")).alias("old"))
    new, old = F.col("new.doc_id"), F.col("old.doc_id")
    changed = lowest.join(known, "key", "left").where(old.isNull() | (new <= old)).select(
        "key", new.alias("doc_id"),
        F.when(new == old, F.concat("old.kinds", "new.kinds")).otherwise(F.col("new.kinds")).alias("kinds"),
        F.col("new.kinds").alias("first"),
        F.when(new < old, F.col("old.kinds")).alias("retracted"),
    )
    changed.write.mode("overwrite").parquet(f"{firsts}/batch={batch}")
    changed = spark.read.schema(changed.schema).parquet(f"{firsts}/batch={batch}")

    def move(kinds: str, sign: int) -> DataFrame:
        """Rows that become first (1) or copies (-1)."""
        moved = changed.select(F.explode(kinds).alias("k")).select("k.*")
        return moved.select(*kind, (F.col("n") * sign).alias("n")).unionByName(
            moved.select("part", (F.col("mask") + COPY).alias("mask"), "good", "toxic", (F.col("n") * -sign).alias("n")))

    # Every row counts as a copy until it is found to be first; rows without an id never are copies.
    arrived = rows.select("part", (F.col("mask") + F.when(F.col("doc_id").isNull(), 0).otherwise(COPY)).alias("mask"),
                          "good", "toxic", "n")
    deltas = arrived.unionByName(move("first", 1)).unionByName(move("retracted", -1))
    deltas.groupBy(*kind).agg(F.sum("n").alias("n")).where("n <> 0").write.mode("overwrite").parquet(
        f"{counters}/batch={batch}")


def count_masks(spark: SparkSession, source: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """Documents per ``part``, ``mask`` of failed filters, ``good`` and ``toxic``, from the files at ``source``.

    ``source`` is a folder or glob of Parquet files with ``doc_id, lang, text``; its files are dealt over about
    ``batches`` micro-batches, so that the state is read a fixed number of times at any size.  ``folder`` keeps the
    stream's checkpoint: run again with new files in ``source``, it adds these alone.
    """
    files = spark.read.parquet(source)
    per_batch = max(1, -(-len(files.inputFiles()) // batches))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    stream = spark.readStream.schema(files.schema).option("maxFilesPerTrigger", per_batch).parquet(source)
    query = (
        stream.select("doc_id", "lang", "text").writeStream
        .option("checkpointLocation", os.path.join(folder, "checkpoint"))
        .foreachBatch(lambda docs, batch: _count_batch(docs, marks, folder, batch))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    counted = _stored(spark, os.path.join(folder, "counters"), COUNTERS)
    return counted.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n > 0")


def compare_orders(masks: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, from the counters of ``count_masks``.

    Per ``part``, ``filter_order`` and ``step`` (from 1): documents ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but were removed earlier), ``unique_fails`` (fail this filter only), ``good_lost``
    and ``toxic_lost`` (removed here with that label), and ``shapley``, the filter's removals summed over all orders.
    A part has at most one counter per mask and labels, whatever its number of documents.
    """
    orders = F.array(*[
        F.struct(F.lit("".join(p)).alias("name"), F.array(*[F.lit(1 << FILTERS.index(f)) for f in p]).alias("bits"))
        for p in itertools.permutations(FILTERS)
    ])
    steps = (
        masks.select("*", F.inline(orders))
        .withColumn("fails", F.transform("bits", lambda b: F.col("mask").bitwiseAND(b) > 0))
        .withColumn("gone", F.array_position("fails", True))
        .select("part", F.col("name").alias("filter_order"), "good", "toxic", "n", "gone", "mask", "bits",
                F.posexplode("fails").alias("at", "fails"))
        .withColumn("step", F.col("at") + 1)
    )
    here, earlier = F.col("gone") == F.col("step"), (F.col("gone") > 0) & (F.col("gone") < F.col("step"))

    def count(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    counts = steps.groupBy("part", "filter_order", "step").agg(
        count(~here & ~earlier).alias("kept"),
        count(here).alias("removed"),
        count(F.col("fails") & earlier).alias("redundant"),
        count(F.col("mask") == F.get("bits", F.col("at"))).alias("unique_fails"),
        count(here & F.col("good")).alias("good_lost"),
        count(here & F.col("toxic")).alias("toxic_lost"),
    )
    same_filter = Window.partitionBy("part", F.substr("filter_order", "step", F.lit(1)))
    return counts.withColumn("shapley", F.sum("removed").over(same_filter))


def audit_filters(spark: SparkSession, source: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """How the filters interact on the documents in the files at ``source``; see ``count_masks`` and ``compare_orders``.

    ``part`` is the document's ``lang``; null counts as an empty one, as does a null text.  Of rows with the same
    text, those with the smallest ``doc_id`` are no copies; rows without an id never are, and make no other row one.
    ``labels`` has ``doc_id, quality, toxic``; of repeated labels the highest counts.  No documents, no rows.
    """
    return compare_orders(count_masks(spark, source, labels, folder, batches))
