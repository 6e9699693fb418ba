"""Exact duplicates by content-defined chunk recipes.

A normalised text is cut where its own bytes say so, so equal passages give equal chunks wherever they stand.
Every chunk is known by a digest, and the digests are verified: each distinct chunk is moved once, and a digest
that two different chunks share is void.  A document is then its recipe, the ordered list of chunk digests;
equal recipes are equal texts, and only recipes are compared and moved between tasks, never long documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletry.llm.common import in_parts, smallest_id_per_key
from palletry.session import checkpoint_dir

WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"

#: Chunks are cut every 4096 bytes on average, and hold this many bytes at least and at most.
MEAN_BITS, SMALLEST, LARGEST = 12, 1024, 32768


def one_space(text: bytes) -> bytes:
    """``text`` with every run of ASCII white space replaced by one space."""
    if not text:
        return text
    words = text.split()
    if not words:
        return b" "
    return b" " * (text[0] in WHITE) + b" ".join(words) + b" " * (text[-1] in WHITE)


def chunks(text: bytes) -> list[bytes]:
    """``text`` cut after windows of eight bytes whose hash ends in zeros."""
    if len(text) <= SMALLEST:
        return [text]
    windows = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    marks = np.flatnonzero(windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MEAN_BITS) == 0) + 8
    found, start = [], 0
    while len(text) - start > SMALLEST:
        k = np.searchsorted(marks, start + SMALLEST)
        end = min(int(marks[k]) if k < len(marks) else len(text), start + LARGEST, len(text))
        found.append(text[start:end])
        start = end
    return [*found, text[start:]] if start < len(text) else found


def recipes(text: Column, bodies: bool, digest: Callable[[bytes], bytes] = xxhash.xxh3_128_digest) -> Column:
    """Per text (null: empty) a struct of its SHA-256, chunk digests in order and, if asked for, chunk bodies."""

    @F.arrow_udf("struct<sha: string, recipe: array<binary>, bodies: array<binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_parts(batches):
            normal = [one_space(t.as_py() or b"") for t in texts]
            parts = [chunks(t) for t in normal]
            yield pa.StructArray.from_arrays([
                pa.array([None if bodies else hashlib.sha256(t).hexdigest() for t in normal], pa.string()),
                pa.array([[digest(c) for c in p] for p in parts], pa.list_(pa.binary())),
                pa.array(parts if bodies else [None] * len(parts), pa.list_(pa.binary())),
            ], ["sha", "recipe", "bodies"])

    return cut(text.cast("binary"))


def shared_digests(docs: DataFrame, digest: Callable[[bytes], bytes]) -> list[bytes]:
    """Digests that stand for more than one chunk: for a 128-bit digest none are expected."""
    cut = docs.select(recipes(F.col("text"), True, digest).alias("c"))
    distinct = cut.select(F.explode(F.arrays_zip("c.recipe", "c.bodies")).alias("c")).select("c.*").distinct()
    return [bytes(r[0]) for r in distinct.groupBy("recipe").count().where("count > 1").select("recipe").collect()]


def find_copies(docs: DataFrame, digest: Callable[[bytes], bytes] = xxhash.xxh3_128_digest) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after every run of ASCII white space is replaced by one space; null
    counts as empty.  ``keep_id`` is the smallest ``doc_id`` among equal texts, ``group_size`` their number, and
    ``kept`` says whether the row is the one that stays.  Rows that repeat a ``doc_id`` and its text count as
    members of the group and share one verdict; a null ``doc_id`` is never kept while others exist.  An empty
    table gives an empty result, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    void = shared_digests(docs, digest)
    cut = docs.select("doc_id", "text", recipes(F.col("text"), False, digest).alias("c"))
    recipe = F.col("c.recipe")
    if void:  # such documents are compared by their whole text as well
        text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary")
        recipe = F.when(F.arrays_overlap(recipe, F.array(*[F.lit(v) for v in void])),
                        F.concat(recipe, F.array(text))).otherwise(recipe)
    rows = cut.select("doc_id", F.col("c.sha").alias("text_sha256"), recipe.alias("recipe")).checkpoint()
    grouped = smallest_id_per_key(rows, "recipe", "doc_id")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return grouped.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
