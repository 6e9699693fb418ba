"""Near duplicates by bottom-k sketches from one hash function.

A text's set of word shingles is sketched by its smallest hashes.  Texts whose sets are alike share most of these
values, so inverted lists of the values bring them together.  Each text is listed under its rarest values only, as
many as are needed to be sure that two alike texts meet; common passages then fill no lists.

A list's most central text is compared with the others first, which joins most of a group of near copies at once
without its pairs.  Texts that still share a list with another group are then described by their whole shingle sets:
one that does not share enough of its set with other groups' texts of some size can have no partner there and leaves,
which makes further values rare.  The few that stay meet in lists by value and size, again the most central text
first: whole sets tell the text that was copied from its copies, which joins those that sketches left out.  Pairs are
made only of texts that are in different groups even then.  Each pair is estimated from the union of its sketches,
and those that may be alike are decided on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletry.llm.common import in_parts, smallest_id_per_key
from palletry.operators.graph import connected_components
from palletry.session import checkpoint_dir

#: Values kept in a sketch.
SKETCH = 64

#: Width of a class of set sizes, and how often texts without a possible partner are sorted out (it only saves work).
CLASS_WIDTH, SORTING_ROUNDS = 1.03, 3

#: Ids that are sent to every executor at most (8 bytes each); more are joined by a shuffle of the texts.
FEW_IDS = 500_000

#: Pairs of one text that are compared in one place; more are dealt out to several tasks, which all get the text.
PAIRS_TOGETHER = 256

#: Words whose hashes a task remembers; it bounds memory, not results.
KNOWN_WORDS = 50_000


class Shingler:
    """Hashed word shingles of texts; A-Z is lower-cased and words are split at ASCII white space."""

    def __init__(self, words: int) -> None:
        self.size = words
        self.known: dict[bytes, int] = {}

    def shingles(self, text: bytes) -> np.ndarray:
        """The distinct 63-bit shingle hashes of ``text``, smallest first."""
        words = text.lower().split()
        if not words:
            return np.zeros(0, np.int64)
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        mixed = np.full(len(words) - size + 1, size, np.uint64)
        for k in range(size):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - size + 1 + k]
            mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        return np.unique(mixed >> np.uint64(1)).astype(np.int64)


def sketched(text: Column, words: int) -> Column:
    """Per text its number of shingles, smallest hashes, and a digest of its whole shingle set."""

    @F.arrow_udf("struct<n: bigint, sketch: array<bigint>, set_id: binary>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for texts in in_parts(batches):
            sets = [shingler.shingles(t.as_py() or b"") for t in texts]
            yield pa.StructArray.from_arrays([
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
            ], ["n", "sketch", "set_id"])

    return sketch(text.cast("binary"))


def shingle_sets(text: Column, words: int) -> Column:
    """The whole shingle set of ``text``."""

    @F.arrow_udf("array<bigint>")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for texts in in_parts(batches):
            yield pa.array([shingler.shingles(t.as_py() or b"") for t in texts], pa.list_(pa.int64()))

    return whole(text.cast("binary"))


def alike(left: Column, right: Column, words: int, percent: int) -> Column:
    """Whether the full shingle sets of two texts have a Jaccard similarity of at least ``percent``."""

    @F.arrow_udf("boolean")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for lefts, rights in batches:
            found = []
            for a, b in zip(lefts, rights):
                a, b = shingler.shingles(a.as_py()), shingler.shingles(b.as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                found.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(found, pa.bool_())

    return compare(left.cast("binary"), right.cast("binary"))


def shared_needed(size: Column, percent: int) -> Column:
    """How many sketch values two alike texts share: for certain (short sets), or but for one pair in a million."""
    share = percent / 100
    sure = int(SKETCH * share - 5 * math.sqrt(SKETCH * share * (1 - share)))
    return F.greatest(F.lit(1), F.least(F.lit(sure), F.ceil(size * share).cast("int")))


def listed(sets: DataFrame, percent: int) -> DataFrame:
    """``key, id, weight``: each set under its rarest sketch values, so that alike sets meet in a list.

    ``weight`` says how common the set's values are: the centre of a group of near copies has most.
    """
    values = sets.select("id", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    found = values.join(shared, "value").groupBy("id").agg(
        F.first("size").alias("size"), F.sum(F.log2("uses")).alias("weight"),
        F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("found"))  # at most SKETCH values
    # Values of no other set are the rarest and lead nowhere; the last ones are not needed to meet.
    rare = F.slice("found", 1, F.greatest(F.lit(0), F.size("found") - shared_needed(F.col("size"), percent) + 1))
    return found.select("id", "weight", F.explode(rare).alias("v")).select(F.col("v.value").alias("key"), "id", "weight")


def with_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """``entries`` of lists that hold texts of different groups, with the text's ``group`` and the list's centre."""
    entries = entries.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    lists = entries.groupBy("key").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("weight", "id")).alias("centre"))
    return entries.join(lists.where("low < high").select("key", F.col("centre.id").alias("centre")), "key")


def centres(entries: DataFrame) -> DataFrame:
    """Pairs of each list's most central text with all others."""
    return entries.where("id != centre").select(
        F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))


def shared_across(values: DataFrame, reach: int) -> DataFrame:
    """``values`` that several groups use, with their number of ``uses``.

    ``near`` says for each size class from ``reach`` below the text's own to ``reach`` above whether a text of
    another group and that class has the value too.
    """
    owners = values.groupBy("value", "class").agg(
        F.count(F.lit(1)).alias("uses"), F.min("group").alias("low"), F.max("group").alias("high"))
    owners = owners.groupBy("value").agg(  # as many entries as there are size classes, at most
        F.sum("uses").alias("uses"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.map_from_entries(F.collect_list(F.struct("class", F.struct("low", "high")))).alias("owners"))
    found = values.join(owners.where("low < high").drop("low", "high"), "value")
    near = []
    for step in range(-reach, reach + 1):
        owner = F.try_element_at("owners", F.col("class") + step)
        near.append(F.coalesce((owner.low != F.col("group")) | (owner.high != F.col("group")), F.lit(False)))
    return found.select("id", "n", "class", "group", "value", "uses", F.array(*near).alias("near"))


def possible_partners(shared: DataFrame, reach: int, share: float) -> DataFrame:
    """``id, partners``: the size classes in which a text may have an alike one, of those that have any.

    Alike sets of sizes n and m have at least share / (1 + share) * (n + m) values in common.  ``common`` counts the
    values that the text shares with the class, ``spare`` how many of them are enough to meet every partner.
    """
    counts = [F.sum(F.get("near", F.lit(k)).cast("int")).alias(f"c{k}") for k in range(2 * reach + 1)]
    partners = []
    for k in range(2 * reach + 1):
        other, common = F.col("class") + (k - reach), F.col(f"c{k}")
        smallest = F.pow(F.lit(CLASS_WIDTH), other)
        needed = F.ceil(share / (1 + share) * (F.col("n") + F.greatest(smallest, share * F.col("n"))) - 1e-6)
        partners.append(F.when((common >= needed) & (share * smallest <= F.col("n") + 1e-6), F.struct(
            F.lit(k).alias("k"), other.alias("other"), common.alias("common"),
            (common - needed + 1).cast("int").alias("spare"))))
    found = shared.groupBy("id", "n", "class").agg(*counts).select("id", F.array_compact(F.array(*partners)).alias("partners"))
    return found.where(F.size("partners") > 0)


def listed_across(lists: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Texts that may have an alike one in another group, under values of their whole sets that are enough to meet it.

    ``class`` is the text's own size class, ``other`` that of the possible partners, ``common`` how many of the text's
    ``n`` values they have.
    """
    share = percent / 100
    reach = math.ceil(-math.log(share) / math.log(CLASS_WIDTH)) if share < 1 else 1
    groups = lists.select("id", "group").distinct().checkpoint()
    sets = texts_of(groups.select("id").distinct().checkpoint(), texts).select("id", shingle_sets(F.col("text"), words).alias("set"))
    size = F.size("set")
    size_class = F.floor(F.log(size) / math.log(CLASS_WIDTH)).cast("int")
    values = groups.join(sets.dropDuplicates(["id"]), "id").select(
        "id", "group", size.alias("n"), size_class.alias("class"), F.explode("set").alias("value")).checkpoint()
    for _ in range(SORTING_ROUNDS):
        shared = shared_across(values, reach).checkpoint()
        partners = possible_partners(shared, reach, share).checkpoint()
        values = shared.join(partners, "id", "left_semi").select("id", "n", "class", "group", "value")

    wanted = shared.join(partners, "id").select("*", F.explode("partners").alias("p")).where(F.get("near", F.col("p.k")))
    entries = wanted.select("id", "n", "class", "group", "uses", "value", "p.other", "p.common", "p.spare").groupBy(
        "id", "n", "class", "group", "other", "common", "spare").agg(F.collect_list(F.struct("uses", "value")).alias("found"))
    return entries.select("*", F.explode(F.slice(F.sort_array("found"), F.lit(1), F.col("spare"))).alias("v")).select(
        "id", "n", "class", "group", "other", "common", F.col("v.value").alias("value"))


def centres_across(entries: DataFrame) -> DataFrame:
    """Pairs of each text with the most central one of those it meets under a value.

    The text that others were copied from has all its values in common with them, and each copy some of its own.
    """
    centre = F.max(F.struct(F.col("common") / F.col("n"), "id", "group")).alias("centre")
    found = entries.groupBy("value", F.col("class").alias("other"), F.col("other").alias("class")).agg(centre)
    return entries.join(found, ["value", "class", "other"]).where(F.col("group") != F.col("centre.group")).select(
        F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))


def pairs_across(entries: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of texts from different groups that have enough values in common with each other's size class."""
    share = percent / 100
    entries = entries.drop("group").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    left, right = (entries.select(*[F.col(c).alias(f"{c}_{side}") for c in entries.columns]) for side in "ab")
    meet = (F.col("value_a") == F.col("value_b")) & (F.col("class_a") == F.col("other_b")) & (F.col("other_a") == F.col("class_b"))
    apart = (F.col("id_a") < F.col("id_b")) & (F.col("group_a") != F.col("group_b"))
    enough = share / (1 + share) * (F.col("n_a") + F.col("n_b")) <= F.least("common_a", "common_b") + 1e-6
    return left.join(right, meet & apart & enough).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, to be sent to every executor for a join while they are few."""
    return F.broadcast(ids) if ids.count() <= FEW_IDS else ids


def texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of the distinct ``ids``; long texts stay where they are while the ids are few."""
    return texts.join(sent_if_few(ids), "id")


def side_by_side(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the ``column`` that ``values`` has for both texts, as ``left`` and ``right``.

    The centre of a large group is in most of the group's pairs.  These are dealt out by their other text, and the
    centre's value is sent to each part.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.ceil(F.count(F.lit(1)) / PAIRS_TOGETHER).cast("int").alias("parts")).checkpoint()
    wanted = texts_of(ids, values).select("id", column, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    divided = ids.where("parts > 1")
    for own, other in ("ab", "ba"):
        part = F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1))).cast("int")
        pairs = pairs.join(sent_if_few(divided.withColumnRenamed("id", own)), own, "left").withColumn(
            f"part_{own}", part).drop("parts")
    for own, name in (("a", "left"), ("b", "right")):
        value = wanted.select(F.col("id").alias(own), F.col("part").alias(f"part_{own}"), F.col(column).alias(name))
        pairs = pairs.join(value, [own, f"part_{own}"])
    return pairs.select("a", "b", "left", "right")


def confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` that are alike: first by the sketch of their union, then on their full sets."""
    union = F.slice(F.sort_array(F.array_union("left", "right")), 1, SKETCH)
    both = F.size(F.array_intersect(union, F.array_intersect("left", "right")))
    share = percent / 100
    least = share - 5 * math.sqrt(share * (1 - share) / SKETCH)
    # Semi joins keep Spark's size estimates at those of the pairs; the joins within would multiply them at each step.
    pairs = pairs.distinct().checkpoint()
    sketches = side_by_side(pairs, sets, "sketch").where(both >= least * F.size(union))
    likely = pairs.join(sketches, ["a", "b"], "left_semi").checkpoint()
    full = side_by_side(likely, texts, "text").where(alike(F.col("left"), F.col("right"), words, percent))
    return likely.join(full, ["a", "b"], "left_semi").checkpoint()


def grouped(links: DataFrame) -> DataFrame:
    """``id, group``: the texts that ``links`` lead to, with the smallest id among them."""
    tied = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key"))
    return connected_components(tied).select(F.col("node").alias("id"), F.col("component").alias("group"))


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``
    in a hundred.  A text with fewer words is one shingle; null texts and those without a word have none and are
    linked with nothing.  ``component_id`` is the smallest ``doc_id`` that links lead to, ``kept`` whether it is
    the row's own.  Rows with equal ``doc_id`` count as one document; rows without one are left out.  An empty
    table gives an empty result, and other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull())
    rows = docs.select("doc_id", sketched(F.col("text"), words).alias("s")).select("doc_id", "s.*").checkpoint()
    # Equal sets are one class from here on, whatever their number.
    named = smallest_id_per_key(rows.where("n > 0").select("doc_id", "n", "set_id"), "set_id", "doc_id")
    named = named.select("doc_id", "n", F.col("keep_id").alias("id")).checkpoint()
    sets = named.where("doc_id = id").select("id").distinct().join(
        rows.select(F.col("doc_id").alias("id"), "n", "sketch").dropDuplicates(["id"]), "id").checkpoint()
    texts = docs.select(F.col("doc_id").alias("id"), "text").where(F.col("text").isNotNull())

    def alike_of(pairs: DataFrame) -> DataFrame:
        return confirmed(pairs, sets, texts, words, percent)

    none = sets.select("id", F.col("id").alias("group")).limit(0)
    entries = listed(sets, percent).checkpoint()
    links = alike_of(centres(with_groups(entries, none)))
    entries = listed_across(with_groups(entries, grouped(links)), texts, words, percent).checkpoint()
    links = links.union(alike_of(centres_across(entries)))
    groups = grouped(links)
    more = alike_of(pairs_across(entries, groups, percent))
    if not more.isEmpty():
        groups = grouped(links.union(more))

    found = named.join(groups, "id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("group", "id").alias("component_id"))
    alone = rows.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))
