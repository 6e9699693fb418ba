"""Conversations as token sequences for training, with a mask of the tokens to learn.

A turn is ``[INST]`` role ``[/INST]`` text ``</s>``.  The three marks are ids of their own after the vocabulary's;
role and text are encoded apart from them and from each other, so no token ever spans two parts.  A mark, or a
special token of the vocabulary, that a text itself holds gets a backslash after its first character (one more if
it has some already): the text reads almost as before, cannot end its turn or open another, and is restored exactly.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MARKS = ("[INST]", "[/INST]", "</s>")

#: Characters encoded at once by a task: bounds memory, not results.
PIECE_CHARS = 1 << 20


def byte_file(folder: str | None = None) -> str:
    """The vocabulary file of byte-level byte-pair encoding in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Template:
    """The marks and escapes of one vocabulary."""

    def __init__(self, settings: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.encode_special_tokens = True
        self.first_mark = self.tokenizer.get_vocab_size(with_added_tokens=True)
        controls = [*MARKS, *(t.content for t in self.tokenizer.get_added_tokens_decoder().values())]
        starts = "[" + "".join(sorted({re.escape(c[0]) for c in controls})) + "]"
        rest = rf"(?=\\*(?:{'|'.join(re.escape(c[1:]) for c in controls)}))"
        self.bare, self.escaped = re.compile(f"({starts}){rest}"), re.compile(rf"({starts})\\{rest}")

    def escape(self, text: str) -> str:
        return self.bare.sub(r"\1\\", text)

    def restore(self, text: str) -> str:
        return self.escaped.sub(r"\1", text)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text, encoded a bounded number of characters at a time."""
        ids, piece, chars = [], [], 0
        for k, text in enumerate(texts):
            piece.append(self.escape(text))
            chars += len(text)
            if chars >= PIECE_CHARS or k == len(texts) - 1:
                found = self.tokenizer.encode_batch(piece, add_special_tokens=False)
                ids += [np.array(e.ids, np.int32) for e in found]
                piece, chars = [], 0
        return ids

    def decode(self, parts: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(parts, skip_special_tokens=False)


@lru_cache(maxsize=2)
def template_for(settings: str) -> Template:
    """One template per Python worker and vocabulary."""
    return Template(settings)


def read_settings(vocabulary: str | None) -> str:
    with open(vocabulary or byte_file(), encoding="utf-8") as f:
        return f.read()


def _assemble(role: Column, text: Column, settings: str, learned: Sequence[str]) -> Column:
    """A turn's token ids and loss mask (``ids`` array of int, ``loss`` array of boolean)."""

    @F.arrow_udf("struct<ids: array<int>, loss: array<boolean>>")
    def assemble(roles: pa.Array, texts: pa.Array) -> pa.Array:
        template = template_for(settings)
        roles = [r or "" for r in roles.to_pylist()]
        names = {r: ids for r, ids in zip(dict.fromkeys(roles), template.encode(list(dict.fromkeys(roles))))}
        marks = np.arange(3, dtype=np.int32)[:, None] + template.first_mark
        parts = [p for r, ids in zip(roles, template.encode([t or "" for t in texts.to_pylist()]))
                 for p in (marks[0], names[r], marks[1], ids, marks[2])]
        # Where every part ends among the batch's tokens; a turn has five parts, its text is the fourth.
        ends = np.cumsum([0, *map(len, parts)])
        change = np.zeros(ends[-1] + 1, np.int32)
        learn = np.isin(roles, learned).astype(np.int32)
        np.add.at(change, ends[3:-1:5], learn)
        np.add.at(change, ends[4:-1:5], -learn)
        offsets = pa.array(ends[::5], pa.int32())
        flat = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        return pa.StructArray.from_arrays([
            pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32())),
            pa.ListArray.from_arrays(offsets, pa.array(change.cumsum()[:-1] > 0)),
        ], ["ids", "loss"])

    return assemble(role, text)


def format_conversations(turns: DataFrame, vocabulary: str | None = None, learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """The token sequence of every conversation in ``turns`` (``conv_id, turn, role, text``), a row per turn.

    Returns ``conv_id``, ``place`` (the turn's, from 1), ``start`` (tokens of the conversation before it), ``ids``
    and ``loss``, which is true for the text of the ``learned`` roles.  A conversation's sequence is the ``ids`` of
    its rows by ``place``; it is kept in turns so that its length is not bounded by a task's memory.

    Turns are ordered by ``turn`` (null first), ties by role and text; repeated rows are turns of their own.  Null
    roles and texts count as empty, a null ``conv_id`` as one conversation.  Other columns are ignored; an empty
    table stays empty.  ``vocabulary`` is a byte-level tokenizer file (default: that in ``TOKENIZER_DIR``).
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    made = rows.withColumn("made", _assemble(F.col("role"), F.col("text"), read_settings(vocabulary), list(learned)))
    in_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    return made.select(
        "conv_id",
        F.row_number().over(in_turn).alias("place"),
        F.coalesce(F.sum(F.size("made.ids")).over(before), F.lit(0)).cast("long").alias("start"),
        "made.ids", "made.loss",
    )


class _Digests:
    """What has been read of one conversation."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.learned, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.chars


READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def read_conversations(formatted: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Decode formatted conversations and digest what they say, one row per conversation.

    ``turns_sha256`` covers role, newline, text and newline of every turn, ``loss_sha256`` the text under the loss
    mask, both restored; ``formatted_chars`` counts the characters of the formatted text with its marks and escapes.
    A conversation's turns pass through one task one by one and are never held together.
    """
    settings = read_settings(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = template_for(settings)
        here = None
        for batch in batches:
            done = []
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                parts = []
                for ids, loss in zip(rows["ids"], rows["loss"]):
                    ids, loss = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                    opened, named, closed = np.flatnonzero(ids >= template.first_mark)
                    parts += [ids[opened + 1:named].tolist(), ids[named + 1:closed].tolist(), ids[loss].tolist()]
                texts = template.decode(parts)
                for k, conv_id in enumerate(rows["conv_id"].to_pylist()):
                    if here is None or here.conv_id != conv_id:
                        done += [here.row()] if here else []
                        here = _Digests(conv_id)
                    role, text, learned = texts[3 * k:3 * k + 3]
                    here.turns += 1
                    here.chars += len(role) + len(text) + sum(map(len, MARKS))
                    here.all.update(f"{template.restore(role)}\n{template.restore(text)}\n".encode())
                    learned = template.restore(learned)
                    here.learned += len(learned)
                    here.loss.update(learned.encode())
            yield _batch(done)
        if here is not None:
            yield _batch([here.row()])

    in_turn = formatted.select("conv_id", "place", "ids", "loss").repartition("conv_id").sortWithinPartitions(
        "conv_id", "place")
    return in_turn.mapInArrow(read, READ_BACK)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in READ_BACK.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], [n for n, _ in fields])
