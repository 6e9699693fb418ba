"""Keep-or-drop rules for documents: base text statistics and an n-gram log-likelihood ratio.

The n-grams are runs of up to four characters into which words are cut, by their hash: every character counts
once, and scripts without spaces need no other rule.  They are counted over the whole corpus, in trusted documents
(running prose by strict text rules) and in all.  A document's score is the mean log ratio of the two over its
runs; a fixed threshold decides, so equal texts always get equal verdicts.

Everything is built-in column expressions.  The counts are a distributed table with a row for every run, so it
grows with the corpus.  The commonest runs, which would crowd single tasks, are weighed where the text lies, and
the others by a join; texts themselves are not moved for it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletry.llm.common import let, words_of
from palletry.session import checkpoint_dir

SYMBOLS = r"[#*$%&|<>]"

#: Characters of an n-gram.
RUN = 4
#: Weights of the commonest n-grams that are sent to every executor at most; the others are joined by a shuffle.
MOST_COMMON = 1 << 16
#: Texts whose scores are sent to every executor at most (about 40 MB); of more, rows and scores meet by a shuffle.
FEW_TEXTS = 1 << 20


def repeated_words(hashes: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice, from the words' hashes."""

    def covered(starts: Column) -> Column:
        # Starts are in order, so each window adds its words up to the next window's start.
        return F.aggregate(
            F.transform(starts, lambda s, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - s, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def twice(windows: Column) -> Column:
        def same(x: Column, y: Column) -> Column:
            return F.coalesce(x["h"] == y["h"], F.lit(False))

        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.transform(
            F.filter(o, lambda x, k: same(x, F.get(o, k + 1)) | ((k > 0) & same(x, F.get(o, k - 1)))),
            lambda x: x["i"]))
        return let(F.sort_array(starts), covered)

    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda a, i: F.xxhash64(a, F.get(hashes, i + 1), F.get(hashes, i + 2)))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(twice(h)))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the base statistics of its texts and ``_hashes``, the 64-bit hash of every word in order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumn("_words", words_of(text))
        .withColumns({
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        })
        .withColumns({
            "n_words": F.size("_hashes").cast("long"),
            "n_repeat_words": let(F.col("_hashes"), repeated_words).cast("long"),
        })
        .drop("_words")
    )


def is_prose(n_words: Column, word_chars: Column, text: Column) -> Column:
    """Whether a text reads like running prose: at least 50 words, nine in ten characters letters but capitals.

    Letters of scripts without case count, and so do the marks that belong to them.
    """
    letters = F.char_length(F.regexp_replace(text, r"[^\p{Ll}\p{Lo}\p{Lm}\p{M}]+", ""))
    return F.coalesce((n_words >= 50) & (letters >= 0.9 * word_chars), F.lit(False))


def runs(text: Column) -> Column:
    """The text's words cut into runs of ``RUN`` characters, the last one of a word shorter."""
    return F.regexp_extract_all(text, F.lit(rf"[^\x20\x09-\x0D]{{1,{RUN}}}"), F.lit(0))


def commonest(counts: DataFrame, most: int) -> tuple[Column, int, int]:
    """Whether a run is one of the commonest, of which there are ``most`` at most, and the sums of ``raw`` and ``target``.

    Runs are taken in classes of about the same number of occurrences, so a few hundred rows describe any corpus.
    """
    size_class = F.floor(4 * F.log2("raw"))
    classes = sorted(counts.groupBy(size_class.alias("size_class")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect(), reverse=True)
    sent = accumulate(c.runs for c in classes)
    first_left = next((c.size_class for c, n in zip(classes, sent) if n > most), -1)
    return size_class > first_left, sum(c.raw for c in classes), sum(c.target for c in classes)


def score_texts(docs: DataFrame, smoothing: float) -> DataFrame:
    """``_text, score``: per distinct text (by hash) the mean log ratio of its runs, counted over all of ``docs``."""
    checkpoint_dir(docs.sparkSession)
    words = words_of(F.col("text"))
    trusted = let(words, lambda w: is_prose(F.size(w), F.char_length(F.array_join(w, "")), F.col("text")))
    # Whatever reads a whole text comes before its runs become rows.
    found = docs.where("text is not null").select(
        F.xxhash64("text").alias("_text"), trusted.cast("long").alias("trusted"), "text")
    each_run = F.explode(runs(F.col("text"))).alias("run")
    counts = found.select("trusted", each_run).groupBy(F.xxhash64("run").alias("run")).agg(
        F.count(F.lit(1)).alias("raw"), F.sum("trusted").alias("target")).checkpoint()
    common, total, target = commonest(counts, MOST_COMMON)
    share = (target + 1) / (total + 1)
    weight = F.log((F.col("target") + smoothing * share) / (F.col("raw") + smoothing) / share)
    known = counts.where(common).select("run", weight.alias("known"))
    rest = counts.where(~common).select("run", weight.alias("weight"))

    # One row per text for its common runs, and one for each other run it has.
    each = found.select("_text", each_run).withColumn("run", F.xxhash64("run")).join(F.broadcast(known), "run", "left")
    met = each.groupBy("_text", F.when(F.col("known").isNull(), F.col("run")).alias("run")).agg(
        F.sum("known").alias("sum"), F.count(F.lit(1)).alias("n")).checkpoint()
    rare = met.where("run is not null").join(rest, "run").select("_text", (F.col("weight") * F.col("n")).alias("sum"), "n")
    return met.where("run is null").select("_text", "sum", "n").union(rare).groupBy("_text").agg(
        (F.sum("sum") / F.sum("n")).alias("score")).checkpoint()


def judge_quality(docs: DataFrame, smoothing: float = 16.0, threshold: float = -0.3, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with its base statistics, ``base_failed``, ``score`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or more than ``max_repeat_percent``
    percent of its words in repeated three-word windows.  Others are kept if the mean log ratio of their
    n-grams is at least ``threshold``: at -0.3 they are a quarter rarer in trusted prose than in the corpus.
    ``smoothing`` is the number of occurrences, divided like the whole corpus, that every n-gram has besides its
    own: rare ones say little.  Null and empty texts have no words, score 0 and fail; repeated rows are judged
    alike, one result per row; an empty table gives an empty result.
    Columns of ``docs`` that carry a result's name are replaced.
    """
    scores = score_texts(docs.select("text"), smoothing)
    if scores.count() <= FEW_TEXTS:
        scores = F.broadcast(scores)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = with_statistics(docs).withColumns({"base_failed": failed, "_text": F.xxhash64("text")}).drop("_hashes", "score")
    return (
        judged.join(scores, "_text", "left").drop("_text")
        .withColumn("score", F.coalesce("score", F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
    )
