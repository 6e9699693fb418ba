"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on every document that the stage before it kept, and returns the
documents that stay, with their columns unchanged; the last returns where each document's tokens are packed.
``run`` writes every stage's result as Parquet in the shared checkpoint folder and reads it again for the next,
so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import gc
import os
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletry.llm.exact import find_copies
from palletry.llm.language import NONE, identify_languages, learn_languages
from palletry.llm.neardup import find_near_copies
from palletry.llm.packing import pack_pieces, token_pieces
from palletry.llm.quality import judge_quality
from palletry.session import work_dir

#: A text in which no language reaches this share has no main language.
LEAST_LANGUAGE_SHARE = 0.4
#: Row numbers sent to every executor at most (about 30 MB); of more, documents and numbers meet by a shuffle.
FEW_ROWS = 1 << 20


def drop_finished_shuffles(spark: SparkSession) -> None:
    """Free the executors' disks of earlier stages' shuffles: Spark deletes them once the driver collects garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``_row, doc_id, text, doc``: every row of ``docs``, whole in ``doc``, with a number of its own.

    A row's number is that of its file and its place there, so retried tasks see the same and texts are not copied.
    Rows that do not come from files are written first.
    """
    drop_finished_shuffles(spark)
    if not docs.inputFiles():
        place = os.path.join(work_dir(spark, "corpus"), uuid.uuid4().hex)
        docs.write.parquet(place)
        docs = spark.read.parquet(place)
    source = docs.metadataColumn("_metadata")
    # One name per file; Spark's driver lists the files of a table in any case.
    files = sorted(r.file for r in docs.select(source.file_path.alias("file")).distinct().collect())
    # An Arrow table, unlike a list of rows, needs no Python workers, which would stay beside those of the stages.
    first = spark.createDataFrame(pa.table({
        "file": pa.array(files, pa.string()), "first": pa.array([k << 40 for k in range(len(files))], pa.int64())}))
    rows = docs.select("doc_id", "text", F.struct("*").alias("doc"), source.file_path.alias("file"), source.row_index.alias("at"))
    return rows.join(F.broadcast(first), "file").select((F.col("first") + F.col("at")).alias("_row"), "doc_id", "text", "doc")


def first_of_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Of each group in ``groups`` (``_row, group``) the ``doc`` with the smallest ``doc_id``; those without one come last."""
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("group").agg(F.min(order).alias("first"))
    stay = first.select("first._row").checkpoint()
    # Whole texts stay where they are while the list of rows is short.
    return rows.join(F.broadcast(stay) if stay.count() <= FEW_ROWS else stay, "_row", "left_semi").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or without a main language.

    Languages are learned from the documents that name theirs.  If none does, only texts without a letter are dropped.
    """
    model = learn_languages(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs.withColumn("_row", F.struct("*")), model)
    clear = (F.col("lang_pred") != NONE) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return judged.where(clear).select("_row.*")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_quality(docs.select("text", F.struct("*").alias("_row"))).where("kept").select("_row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of rows with the same text, keep one: that with the smallest id."""
    rows = numbered(spark, docs)
    found = find_copies(rows.select(F.col("_row").alias("doc_id"), "text"))
    return first_of_groups(rows, found.select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("group")))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest id."""
    rows = numbered(spark, docs)
    found = find_near_copies(rows.select(F.col("_row").alias("doc_id"), "text"))
    return first_of_groups(rows, found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("group")))


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    pieces = token_pieces(docs.select("doc_id", "text"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``; returns the packing."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = os.path.join(work_dir(spark, "corpus"), uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
