"""License notices in texts, found by the five-word shingles they share.

Every shingle of every text is looked up among the notices' own, where the text lies; only matches are moved.  A
notice is reported if the text holds enough of its shingles, wherever it stands and however its lines are broken.

All of it is built-in column expressions.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletry.llm.common import let

#: Shingles of notices that are sent to every executor at most (16 bytes each); more are joined by a shuffle.
FEW_SHINGLES = 1_000_000

GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version.")

# Usual wordings of license notices, the headers of source files and whole license texts, by license.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("proprietary", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("GPL-2.0", GNU_HEADER.format(work="program", name="General Public License", version="2")),
    ("GPL-3.0", GNU_HEADER.format(work="program", name="General Public License", version="3")),
    ("LGPL-2.1", GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1")),
    ("LGPL-3.0", GNU_HEADER.format(work="library", name="Lesser General Public License", version="3")),
    ("AGPL-3.0", GNU_HEADER.format(work="program", name="Affero General Public License", version="3")),
    *sorted((f.name.removesuffix(".txt"), f.read_text("utf-8"))
            for f in files("palletry.llm").joinpath("license_texts").iterdir()),
]


def plain_words(text: Column) -> Column:
    """The words of ``text``: runs of letters and digits, so that commas and comment marks do not matter."""
    return F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{N}]+"), "")


def sentences(text: Column) -> Column:
    """The sentences of ``text``, which may run over several lines, and its lines, cut into sentences."""
    end = r"(?<=[.!?])[\x20\x09-\x0D]+"
    return F.concat(F.split(text, end), F.split(text, rf"{end}|[\n\r]+"))


def five_words(text: Column) -> Column:
    """Hashes of the five-word shingles of ``text``."""

    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 4, F.lit(0))), lambda a, i: F.xxhash64(
            a, F.get(w, i + 1), F.get(w, i + 2), F.get(w, i + 3), F.get(w, i + 4)))

    return let(F.transform(plain_words(text), lambda w: F.xxhash64(w)), hashes)


def few_words(sentence: Column) -> Column:
    """The hash of a ``sentence`` of one to four words, as an array; others give none."""
    return let(plain_words(sentence), lambda w: F.when(
        F.size(w).between(1, 4), F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<bigint>")))


def shingles(text: Column) -> Column:
    """The distinct shingles of ``text``: any five words in a row, and whole sentences and lines of fewer."""
    return let(F.lower(F.coalesce(text, F.lit(""))), lambda t: F.array_distinct(
        F.concat(five_words(t), F.flatten(F.transform(sentences(t), few_words)))))


def notice_shingles(notice: Column) -> Column:
    """The distinct shingles that a text with ``notice`` holds: five words in a row, or the whole of a shorter notice."""
    return let(F.lower(notice), lambda t: F.array_distinct(F.concat(five_words(t), few_words(t))))


def find_licenses(docs: DataFrame, notices: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, license, containment``: licenses of which a text holds a notice.

    ``notices`` has ``license`` and ``notice``.  A notice is held if at least ``percent`` in a hundred of its
    five-word shingles are in the text; ``containment`` is the largest such share.  Of notices of
    different licenses that share a passage, one whose shared shingles are all among another's does not count.  A
    notice of fewer than five words must be a sentence or line of its own.  Null and empty texts hold nothing and have no row; rows that
    repeat a ``doc_id`` count as one document; empty tables give an empty result; other columns are ignored.
    """
    known = notices.where(F.col("notice").isNotNull()).select(
        "license", F.xxhash64("license", "notice").alias("notice"), notice_shingles(F.col("notice")).alias("all")).distinct()
    wanted = known.select("notice", F.explode("all").alias("shingle"))
    sizes = known.select("license", "notice", F.size("all").alias("size"))
    if wanted.count() <= FEW_SHINGLES:
        wanted, sizes = F.broadcast(wanted), F.broadcast(sizes)

    held = docs.select("doc_id", F.explode(shingles(F.col("text"))).alias("shingle")).join(wanted, "shingle")
    shared = held.groupBy("doc_id", "notice").agg(F.collect_set("shingle").alias("shared"))  # a notice's at most
    enough = shared.join(sizes, "notice").where(100 * F.size("shared") >= percent * F.col("size"))
    share = (F.size("shared") / F.col("size")).alias("containment")
    every = enough.select("doc_id", "license", share, "shared").groupBy("doc_id").agg(
        F.collect_list(F.struct("license", "containment", "shared")).alias("every"))

    def outdone(match: Column) -> Column:
        def better(other: Column) -> Column:
            more = (F.size(other.shared) > F.size(match.shared)) | (other.containment > match.containment)
            return more & (other.license != match.license) & (F.size(F.array_except(match.shared, other.shared)) == 0)

        return F.exists("every", better)

    best = every.select("doc_id", F.explode(F.filter("every", lambda match: ~outdone(match))).alias("match"))
    return best.select("doc_id", "match.license", "match.containment").groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"))
