"""Packing of tokenised documents into training sequences of a fixed length.

How many pieces of each length exist is all the planner needs: the histogram has one count per length, however
many documents there are.  It solves the configuration program (which mixes of lengths fill a sequence, and how
often to use each) by multiplicative weights: lengths that lag behind gain weight, and a knapsack over the
sequence's length finds the mix worth most.  Mixes are rounded down to whole sequences; what remains is packed
largest first.  Each piece then looks up its place by its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from palletry.llm.bpe import WHITE, text_pieces, word_file
from palletry.llm.common import in_parts
from palletry.session import checkpoint_dir

#: Pieces of one length are ranked in parts of about this size, so a common length is shared by many tasks.
PART_ROWS = 2000
#: Characters worked on together, and words the library is given at once: they bound memory, not results.
GROUP_CHARS = 1 << 23
WORDS_AT_ONCE = 100
#: Latin letters between symbols.  Not among these: the apostrophe of contractions and what opens a special token.
SYMBOLS = r"[!-&(-/:;=-@\[-`{-~]*"
LATIN_RUN = f"^(?P<before>{SYMBOLS})(?P<word>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<after>{SYMBOLS})$"


def best_mix(worth: np.ndarray) -> np.ndarray:
    """How often each length appears in the most valuable mix that fits; ``worth[l]`` is -inf for absent lengths."""
    size = len(worth) - 1
    best, taken = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        values = worth[1 : room + 1] + best[room - 1 :: -1] if room > 1 else worth[1:2] + best[:1]
        k = int(values.argmax())
        if values[k] > best[room - 1]:
            best[room], taken[room] = values[k], k + 1
        else:
            best[room] = best[room - 1]
    mix, room = np.zeros(size + 1, int), size
    while room:
        mix[taken[room]] += taken[room] > 0
        room -= max(1, taken[room])
    return mix


def weigh_mixes(counts: np.ndarray, rounds: int) -> list[tuple[np.ndarray, float]]:
    """Mixes and how often to use each: an approximate solution of the configuration program.

    Each round uses the most valuable mix until half of its scarcest length is covered, then lowers the
    weights of the lengths in it by their share covered.
    """
    lengths = np.arange(len(counts))
    weight = np.where(counts > 0, lengths / (len(counts) - 1), -np.inf)
    found = []
    for _ in range(rounds if (counts[:-1] > 1).any() else 0):
        mix = best_mix(weight)
        used = mix > 0
        times = 0.5 * (counts[used] / mix[used]).min()
        weight[used] *= np.exp(-0.2 * times * mix[used] / counts[used])
        found.append((mix, times))
    return found


def plan_sequences(counts: np.ndarray, rounds: int = 400) -> list[tuple[np.ndarray, int]]:
    """Whole sequences for ``counts[l]`` pieces of each length ``l``: mixes of lengths and their numbers."""
    left, plan = counts.copy(), []
    for mix, times in weigh_mixes(counts, rounds):
        used = mix > 0
        n = min(int(times), int((left[used] // mix[used]).min()))
        if n > 0 and mix @ np.arange(len(mix)) == len(counts) - 1:  # full sequences only
            left = left - n * mix
            plan.append((mix, n))
    while left.any():  # largest first; every mix uses up a length, so there are as many as lengths at most
        mix, room = np.zeros_like(left), len(counts) - 1
        while room and (fits := np.flatnonzero(left[: room + 1] > mix[: room + 1])).size:
            length = int(fits[-1])
            n = min(room // length, int(left[length] - mix[length]))
            mix[length] += n
            room -= n * length
        used = mix > 0
        n = int((left[used] // mix[used]).min())
        left = left - n * mix
        plan.append((mix, n))
    return plan


def places(counts: np.ndarray, plan: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, ...]:
    """Runs of pieces, numbered by length and rank: first number, first sequence and offset of each run."""
    first = np.concatenate([[0], counts.cumsum()[:-1]])
    runs, sequence = [], 0
    for mix, n in plan:
        offset = 0
        for length in np.flatnonzero(mix)[::-1]:
            for _ in range(mix[length]):
                runs.append((first[length], sequence, offset))
                first[length] += n
                offset += length
        sequence += n
    runs.sort()
    return tuple(np.array(x, np.int64) for x in zip(*runs)) if runs else (np.zeros(0, np.int64),) * 3


def pack_pieces(pieces: DataFrame, capacity: int = 4096, rounds: int = 400) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed into few sequences of at most ``capacity`` tokens.

    ``pieces`` has ``length`` (1 to ``capacity``) and the columns ``doc_id`` and ``piece`` that tell rows apart;
    rows that repeat both are packed as pieces of their own.  An empty table stays empty.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length
        counts[length] = n
    starts, sequences, offsets = places(counts, plan_sequences(counts, rounds))
    before = F.lit(counts.cumsum() - counts)
    parts = F.lit(1 + counts // PART_ROWS)

    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.get(parts, F.col("length"))))
    sizes = parted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    rank = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1
    numbered = parted.withColumn("_rank", rank).join(sizes, ["length", "_part"])
    number = F.get(before, F.col("length")) + F.col("_earlier") + F.col("_rank")

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def look_up(numbers: pa.Array) -> pa.Array:
        numbers = numbers.to_numpy(zero_copy_only=False)
        run = np.searchsorted(starts, numbers, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequences[run] + numbers - starts[run]), pa.array(offsets[run])], ["sequence_id", "offset"])

    return numbered.withColumn("_place", look_up(number)).select(*pieces.columns, "_place.*")


class RunEncoder:
    """Token ids of whole texts by the tokenizers library, which sees every run between white space once a group.

    White space has no tokens of its own, so a text's ids are those of its runs.  Most runs are Latin letters with
    symbols around them: each of these parts is a word to the library, so they go straight to its merges, many at
    a time, and the token that ends a word tells them apart.  Other runs go through all of the library's steps.
    """

    def __init__(self, settings: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(settings)
        model = self.tokenizer.model
        self.merges = Tokenizer(model)
        self.merges.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.merges.get_vocab(with_added_tokens=False)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(model.end_of_word_suffix)]] = True

    def runs(self, texts: list[str]) -> pa.ListArray:
        """The runs between white space of each text."""
        # Arrow also splits at the separators 1C to 1F, which are no white space to the library.
        if any(c in text for text in texts for c in "\x1c\x1d\x1e\x1f"):
            return pa.array(map(WHITE.split, texts), pa.list_(pa.string()))
        return pc.utf8_split_whitespace(pa.array(texts, pa.string()))

    def word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of words that need no more than the merges; an empty word has none."""
        filled = pc.not_equal(words, "")
        some = words.filter(filled).to_pylist()
        ids = np.concatenate([np.zeros(0, "<u4")] + [
            np.array(self.merges.encode_batch_fast([" ".join(some[k : k + WORDS_AT_ONCE])])[0].ids, "<u4")
            for k in range(0, len(some), WORDS_AT_ONCE)])
        ends = np.zeros(len(words) + 1, np.int32)
        ends[1:][filled.to_numpy(zero_copy_only=False)] = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        return pa.ListArray.from_arrays(ends.cumsum(dtype=np.int32), ids)

    def run_ids(self, runs: pa.StringArray) -> pa.ListArray:
        """The ids of each run."""
        before, word, after = pc.extract_regex(runs, LATIN_RUN).flatten()  # all null for other runs
        parts = pa.concat_arrays([before, pc.utf8_lower(word), after]).dictionary_encode()
        others = runs.filter(word.is_null()).to_pylist()
        ids = [self.word_ids(parts.dictionary)]
        for k in range(0, len(others), WORDS_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(others[k : k + WORDS_AT_ONCE], add_special_tokens=False)
            ids.append(pa.array([e.ids for e in encoded], pa.list_(pa.uint32())))
        places = parts.indices.fill_null(-1).to_numpy().reshape(3, -1).T.copy()
        whole = places[:, 0] < 0
        places[whole, 0] = len(parts.dictionary) + np.arange(len(others))
        found = pa.concat_arrays(ids).take(pa.array(places.ravel(), mask=places.ravel() < 0))
        return pa.ListArray.from_arrays(found.offsets[::3], found.values)

    def encode_group(self, texts: list[str]) -> Iterator[bytes]:
        runs = self.runs(texts)
        words = runs.flatten().dictionary_encode()
        found = self.run_ids(words.dictionary).take(words.indices)
        ends = found.offsets.to_numpy()[runs.offsets.to_numpy()].tolist()
        ids = found.values.to_numpy()
        return (ids[a:b].tobytes() for a, b in zip(ends, ends[1:]))

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """For each text, in one or more parts: its position and ids as little-endian 32-bit numbers."""
        held: list[tuple[int, str]] = []
        room = GROUP_CHARS
        for k, text in enumerate(texts):
            for piece in text_pieces(text):
                held.append((k, piece))
                room -= len(piece)
                if room <= 0:
                    yield from zip([k for k, _ in held], self.encode_group([t for _, t in held]))
                    held, room = [], GROUP_CHARS
        yield from zip([k for k, _ in held], self.encode_group([t for _, t in held]))


@lru_cache(maxsize=1)
def run_encoder(settings: str) -> RunEncoder:
    """One encoder per Python worker."""
    return RunEncoder(settings)


def cut_tokens(text: Column, settings: str, capacity: int, end_id: int) -> Column:
    """The token ids of ``text`` and ``end_id``, cut into an array of pieces of at most ``capacity`` ids."""

    @F.arrow_udf("array<struct<start: bigint, length: bigint, ids: binary>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = run_encoder(settings)
        step, end = 4 * capacity, end_id.to_bytes(4, "little")
        for texts in in_parts(batches, GROUP_CHARS):
            ids = [[] for _ in texts]
            for k, part in encoder.encode(t.as_py() or "" for t in texts):
                ids[k].append(part)
            rows = []
            for parts in ids:
                whole = b"".join([*parts, end])
                rows.append([{"start": at // 4, "length": len(whole[at : at + step]) // 4, "ids": whole[at : at + step]}
                             for at in range(0, len(whole), step)])
            yield pa.array(rows, pa.list_(pa.struct(
                [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])))

    return cut(text)


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """One row per piece of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``vocabulary`` is a tokenizer file with a special token that drops white space (default: the word-level one).

    A document is the token ids of its whole ``text`` (null: empty) and ``end_id``; only longer ones than
    ``capacity`` are cut.  ``ids`` holds little-endian unsigned 32-bit numbers.  Repeated rows each give their
    pieces; an empty table gives none; other columns are left out.
    """
    with open(vocabulary or word_file(), encoding="utf-8") as f:
        settings = f.read()
    cut = docs.select("doc_id", F.posexplode(cut_tokens(F.col("text"), settings, capacity, end_id)))
    return cut.select("doc_id", F.col("pos").alias("piece"), "col.start", "col.length", "col.ids")
