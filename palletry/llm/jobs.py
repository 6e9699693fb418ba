"""The corpus operators applied to whole tables: ``job(spark, folder)`` with production parameters.

``folder`` holds one ``<table>.parquet`` per table.  Each job reads every row of its table and returns the
columns a downstream job keeps; texts and other bulky columns stay behind.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletry.llm.audit import audit_filters
from palletry.llm.bpe import encode_texts
from palletry.llm.exact import find_copies
from palletry.llm.html import extract_text
from palletry.llm.language import identify_languages, learn_languages
from palletry.llm.licenses import NOTICES, find_licenses
from palletry.llm.neardup import find_near_copies
from palletry.llm.packing import pack_pieces, token_pieces
from palletry.llm.quality import judge_quality
from palletry.llm.toxicity import learn_toxicity, score_toxicity
from palletry.llm.urls import judge_urls
from palletry.session import work_dir
from palletry.sources.tables import tables_glob

# Host, path and verdict of the rules that page urls are held against.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int) -> Column:
    """A fixed part, from 0, for every document: rows of one part are kept out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs.where(fold(4) != 2).select("text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labelled ones is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold(5) != 0).select("doc_id", "toxic")
    model = learn_toxicity(docs, labels)
    found = score_toxicity(docs, model)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = extract_text(table(spark, folder, "pages").select("page_id", "url", "html")).drop("html")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base text statistics, score and verdict of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge_quality(docs).drop("text")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text of every document."""
    docs = encode_texts(table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return find_copies(table(spark, folder, "documents").select("doc_id", "text"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return find_near_copies(table(spark, folder, "documents").select("doc_id", "text"), percent=85)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices held by documents."""
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    return find_licenses(table(spark, folder, "documents").select("doc_id", "text"), notices)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 4096."""
    pieces = token_pieces(table(spark, folder, "documents").select("doc_id", "text"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from the documents in every order of applying them."""
    state = os.path.join(work_dir(spark, "filter_audit"), uuid.uuid4().hex)
    return audit_filters(spark, tables_glob(folder, "documents"), table(spark, folder, "labels"), state)
