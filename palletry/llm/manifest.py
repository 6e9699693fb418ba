"""A hash-tree manifest of a document table, with a proof of membership for every document.

The documents of each source, in the order of their ids, are the leaves of a tree in which every run of three
nodes has the digest of their digests as parent; the sources' top digests are the leaves of another such tree,
whose top stands for the whole table.  A document's proof is what its digest must be combined with, level by
level, to give that top digest again.

The trees are stored by content: a record leads from a node's digest to the digests below it, four levels at a
time.  Proofs are read from the top down: a request follows its document's rank digit by digit, notes the
children it does not select and goes on with the digest of the one it does.  Requests that share the way so far
are one row, so the records near the top are looked up once and not by every document; the noted runs are
reversed at the end.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palletry.llm.common import let

#: Children of a node, and levels of the tree that one record covers.
RUN = 3
LEVELS = 4
LEAVES = RUN**LEVELS

PATH = "array<struct<before: string, after: string>>"


def digest_of(values: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of an array of strings, one after the other."""
    return F.sha2(F.array_join(values, ""), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row's fields: each is ``-`` if null, else its length in bytes, a colon and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The top digest that a leaf's ``digest`` leads to with the siblings of ``path`` (from the leaf up)."""
    return F.aggregate(path, digest, lambda low, run: F.sha2(F.concat(run.before, low, run.after), 256))


def _number(rows: DataFrame, order: Sequence[str], folder: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in their ``tree`` by ``order``, and ``height``, the tree's levels.

    Rows are sorted across all tasks and written; a task's share of a tree then starts where the shares before it
    end, so that a tree with most of the rows is numbered by many tasks.
    """
    name = os.path.join(folder, "sorted")
    keys = ["tree", *order]
    (rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(name))
    placed = rows.sparkSession.read.parquet(name).withColumn("_share", F.shiftright("_at", 33))
    shares = placed.groupBy("tree", "_share").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    powers = F.array(*[F.lit(RUN**k).cast("bigint") for k in range(40)])
    shares = shares.select(
        "tree", "_share", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("_size"),
    ).withColumn("height", F.size(F.filter(powers, lambda p: p < F.col("_size"))))
    return placed.join(shares, ["tree", "_share"]).withColumn("rank", F.col("_at") + F.col("_shift")).drop(
        "_at", "_share", "_shift", "_size")


def _levels_over(digests: Column, levels: Column) -> Column:
    """The nodes of each level from ``digests`` up: every run of three is the digest of its own."""
    def above(low: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(low) - 1) / RUN).cast("int"))
        return F.transform(runs, lambda k: digest_of(F.slice(low, k * RUN + 1, F.lit(RUN))))

    def grow(known: Column, _: Column) -> Column:
        return let(F.element_at(known, -1), lambda low: F.concat(known, F.array(above(low))))

    steps = F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), levels)
    return F.aggregate(steps, F.array(digests), grow)


def _write_trees(rows: DataFrame, order: Sequence[str], folder: str) -> tuple[DataFrame, int]:
    """Write the records of every ``tree`` in ``rows`` (``digest`` and columns to carry), a layer at a time.

    Returns the top of each tree (``tree, digest, layers``) and the number of layers of the tallest.
    """
    spark = rows.sparkSession
    nodes = _number(rows, order, folder)
    tallest = nodes.agg(F.max("height")).first()[0] or 0
    layers = max(1, -(-tallest // LEVELS))
    tops = []
    for layer in range(layers):
        place = os.path.join(folder, f"layer={layer}")
        low = F.array_sort(F.collect_list(F.struct("rank", F.struct(*[c for c in nodes.columns if c not in
                                                                      ("tree", "rank", "height")]).alias("row"))))
        here = nodes.groupBy("tree", "height", F.floor(F.col("rank") / LEAVES).alias("rank")).agg(low.alias("low"))
        here = here.withColumn("rows", F.transform("low", lambda r: r.row)).drop("low")
        covered = F.least(F.lit(LEVELS), F.col("height") - layer * LEVELS)
        here = here.withColumn("levels", _levels_over(F.transform("rows", lambda r: r.digest), covered))
        here.withColumn("digest", F.element_at(F.element_at("levels", -1), 1)).write.parquet(place)
        done = spark.read.parquet(place)
        finished = F.col("height") <= (layer + 1) * LEVELS
        tops.append(done.where(finished).select("tree", "digest", F.lit(layer + 1).alias("layers")))
        nodes = done.where(~finished).select("tree", "height", "rank", "digest")
    found = tops[0]
    for more in tops[1:]:
        found = found.unionByName(more)
    return found, layers


def write_manifest(docs: DataFrame, folder: str) -> None:
    """Write the manifest of ``docs`` under ``folder``, a new folder that all executors share.

    ``docs`` has ``source``, ``doc_id``, the leaf's ``digest`` and any columns that proofs shall carry along.
    Within a source, leaves ascend by ``doc_id`` (null first), then by digest; sources ascend by their bytes,
    null first.  Rows that repeat a document are leaves of their own.
    """
    documents, sources = os.path.join(folder, "documents"), os.path.join(folder, "sources")
    # A tree's name: no source sorts before any source.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = os.path.join(folder, "leaves")
    docs.withColumn("tree", tree).write.parquet(leaves)
    tops, layers = _write_trees(docs.sparkSession.read.parquet(leaves), ["doc_id", "digest"], documents)
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", "layers")
    root, above = _write_trees(subroots, ["name"], sources)
    root.select("digest", F.lit(layers).alias("document_layers"), F.lit(above).alias("source_layers")).write.parquet(
        os.path.join(folder, "root"))


def _descend(requests: DataFrame, folder: str, layer: int) -> DataFrame:
    """Requests that stand at a node of ``layer``, led to the rows below it with the siblings they pass."""
    records = requests.sparkSession.read.parquet(os.path.join(folder, f"layer={layer}"))
    records = records.select("digest", "levels", "rows").dropDuplicates(["digest"])
    width = F.array(*[F.lit(RUN**k) for k in range(LEVELS)])

    def run(levels: Column, place: Column, k: Column) -> Column:
        """What the node over ``place`` at level ``k`` has beside it in its run."""
        level = F.element_at(levels, k + 1)
        at = F.floor(place / F.element_at(width, k + 1)).cast("int")
        digit = at % RUN
        return F.struct(
            F.array_join(F.slice(level, at - digit + 1, digit), "").alias("before"),
            F.array_join(F.slice(level, at + 2, F.lit(RUN - 1) - digit), "").alias("after"),
        )

    down = F.reverse(F.slice(F.array(*[F.lit(k) for k in range(LEVELS)]), F.lit(1), F.size("levels") - 1))
    passed = F.transform("rows", lambda row, place: F.struct(
        row.alias("row"),
        F.concat("path", F.transform(down, lambda k: run(F.col("levels"), place, k))).alias("path"),
    ))
    kept = [c for c in requests.columns if c not in ("digest", "path")]
    return requests.join(records, "digest").select(*kept, F.inline(passed))


def read_proofs(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """Every document of the manifest in ``folder`` with ``subroot``, ``root`` and ``path``.

    ``path`` lists, from the leaf up to the root, the digests before and after the node in its run of three,
    joined; both are empty where a node is alone.  ``wanted`` (``source``) asks for the documents of some sources
    only: no other source's records are read.  An empty manifest has no rows.
    """
    documents, sources = os.path.join(folder, "documents"), os.path.join(folder, "sources")
    top = spark.read.parquet(os.path.join(folder, "root"))
    known = top.select("document_layers", "source_layers").first()
    if known is None:
        return _proofs(spark.read.parquet(os.path.join(folder, "leaves")).limit(0).select(
            F.struct("*").alias("row"), F.lit("").alias("subroot"), F.lit("").alias("root"),
            F.array().cast(PATH).alias("path")))
    requests = top.select("digest", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    for layer in reversed(range(known.source_layers)):
        requests = _descend(requests, sources, layer)
        if layer:
            requests = requests.select("row.digest", "root", "path")
    subroots = requests.select("row.digest", "row.layers", "row.name", "root", F.col("row.digest").alias("subroot"), "path")
    if wanted is not None:
        names = wanted.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")).distinct()
        subroots = subroots.join(names, "name", "left_semi")
    requests = None
    for layer in reversed(range(known.document_layers)):
        begun = subroots.where(F.col("layers") == layer + 1).select("digest", "root", "subroot", "path")
        requests = _descend(begun if requests is None else begun.unionByName(requests), documents, layer)
        if layer:
            requests = requests.select("row.digest", "root", "subroot", "path")
    return _proofs(requests)


def _proofs(requests: DataFrame) -> DataFrame:
    return requests.select("row.*", "subroot", "root", F.reverse("path").alias("path")).drop("tree")


def check_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Hold received copies of documents against a manifest of the originals, written under ``folder``.

    ``docs`` has the original columns ``doc_id, source, lang, n_chars, text`` and ``received``, the text as it
    arrived.  Per row: ``doc_id``; the original's ``leaf``; ``subroot`` and ``root``; ``proof_sha256``, the digest
    of its siblings from the leaf up; ``folded_root``, which the received copy leads to with these siblings; and
    ``verified``, whether that is the root.  Nulls differ from empty values; an empty table gives no rows.
    """
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("source", "doc_id", leaf_digest(*head, F.col("text")).alias("digest"),
                         leaf_digest(*head, F.col("received")).alias("found"))
    write_manifest(leaves, folder)
    siblings = F.transform("path", lambda run: F.concat(run.before, run.after))
    return read_proofs(docs.sparkSession, folder).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest_of(siblings).alias("proof_sha256"),
        fold(F.col("found"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
