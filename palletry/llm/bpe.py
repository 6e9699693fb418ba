"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary file.

The vocabulary merges bytes inside a word and marks a word's end.  A word's encoding is fixed by its last
token: tokens may follow each other only if the merges leave that pair apart, and exactly one vocabulary entry
that ends at a position can follow the encoding before it.  So the distinct words of a batch are put in a trie
(their sorted order walks it depth first) and the last token is carried from each node to its children: a prefix
that many words share is encoded once.

Texts are normalised as the vocabulary file says: NFC, white space to one space, lower case; then split into
contractions, runs of letters, single digits and runs of other symbols.  Special tokens in a text get their ids.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Contractions, letter runs, single digits, runs of anything else; white space is dropped.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# White space of the vocabulary's patterns (Unicode's list; the separators 1C to 1F are no white space there).
BLANK = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE = regex.compile(f"[{BLANK}]+")

#: Characters worked on at once and words remembered per worker: they bound memory, not results.
PIECE_CHARS = 1 << 20
KNOWN_WORDS = 400_000


def word_file(folder: str | None = None) -> str:
    """The vocabulary file of word-level byte-pair encoding in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped to the byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def text_pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of bounded length, cut at white space."""
    start = 0
    while len(text) - start > PIECE_CHARS:
        blank = WHITE.search(text, start + PIECE_CHARS)
        if not blank:
            break
        yield text[start : blank.start()]
        start = blank.start()
    yield text[start:] if start else text


class WordEncoder:
    """Encodes words with the vocabulary and merges of one file; keeps what it has encoded.

    A word is held as a string of symbols: one character per byte, the last one raised by 256 to mark the end.
    """

    END = "</w>"

    def __init__(self, settings: str, decodes: bool = True) -> None:
        self.decodes = decodes
        spec = json.loads(settings)
        letters = byte_letters()

        def symbols(token: str) -> str:
            ends = token.endswith(self.END) and len(token) > len(self.END)
            codes = [letters[c] for c in (token[: -len(self.END)] if ends else token)]
            codes[-1] += 256 * ends
            return "".join(map(chr, codes))

        vocabulary = spec["model"]["vocab"]
        self.names = {i: t for t, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        ids = {t: symbols(t) for t in vocabulary}
        self.texts = {vocabulary[t]: s for t, s in ids.items()}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.ids = {s: vocabulary[t] for t, s in ids.items()}
        # Entries that their own text's merges do not produce can never appear.
        self.ids = {s: i for s, i in self.ids.items() if len(s) == 1 or self.merged(s) == [i]}
        # The lengths of entries by their last three symbols, longest first: how far back from a position to look.
        lengths: dict[str, set[int]] = {}
        for s in self.ids:
            lengths.setdefault(s[-3:], {len(s[-2:]) if s[-2:] in self.ids else 1, 1}).add(len(s))
        self.lengths = {end: sorted(found, reverse=True) for end, found in lengths.items()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.codes: dict[str, bytes] = {}
        self.tokens: dict[str, str] = {}

    def merged(self, symbols: str) -> list[int]:
        """The encoding of a short symbol string by applying the merges in order."""
        ids = [self.ids[c] for c in symbols]
        while len(ids) > 1:
            rank, at = min((self.merges.get(pair, (len(self.merges), 0))[0], k)
                           for k, pair in enumerate(zip(ids, ids[1:])))
            if rank == len(self.merges):
                break
            ids[at : at + 2] = [self.merges[ids[at], ids[at + 1]][1]]
        return ids

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens as they are when they stand side by side."""
        found = self.apart[left, right] = self.merged(self.texts[left] + self.texts[right]) == [left, right]
        return found

    def learn(self, words: Iterable[str]) -> None:
        """Encode words not seen yet: a depth-first walk over the trie of their symbols."""
        coded = []
        for word in words:
            raw = word.encode("utf-8", "replace").decode("latin-1")
            coded.append((raw[:-1] + chr(ord(raw[-1]) + 256), word))
        coded.sort()
        ids, lengths, texts, apart = self.ids, self.lengths, self.texts, self.apart
        path, last = "", [-1]  # the symbols down to the current node, and the last token at each node
        for symbols, word in coded:
            depth = len(os.path.commonprefix((path, symbols)))
            del last[depth + 1 :]
            for end in range(depth + 1, len(symbols) + 1):
                ending = symbols[max(0, end - 3) : end]
                for length in lengths.get(ending) or lengths.get(ending[-2:]) or (1,):
                    start = end - length
                    if start < 0 or (token := ids.get(symbols[start:end])) is None:
                        continue
                    if not start:
                        break
                    follows = apart.get((last[start], token))
                    if follows or follows is None and self.may_follow(last[start], token):
                        break
                last.append(token)
            path, end, found = symbols, len(symbols), []
            while end:
                found.append(last[end])
                end -= len(texts[last[end]])
            found.reverse()
            self.codes[word] = struct.pack(f"<{len(found)}I", *found)
            if self.decodes:
                self.tokens[word] = " ".join([self.names[i] for i in found])

    def runs(self, text: str) -> list[str]:
        """``text`` cut at white space, in order; around special tokens, cut into words."""
        if "<|" in text:
            found: list[str] = []
            for k, part in enumerate(self.split_special.split(text)):
                found += [part] if k % 2 else SPLIT.findall(self.lowered(part))
            return found
        text = self.lowered(text)
        # Python also splits at the separators 1C to 1F, which belong to words here.
        return SPLIT.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def lowered(self, text: str) -> str:
        if not text.isascii():
            # Letters are lowered one by one: no special form for a sigma that ends a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes, str]]:
        """For each text, in one or more parts: its position, ids as little-endian 32-bit numbers, decoded text.

        Parts of several texts are gathered up to a bounded length, so their words share one trie.
        """
        held: list[tuple[int, list[str]]] = []
        room = PIECE_CHARS
        for k, text in enumerate(texts):
            for piece in text_pieces(text):
                held.append((k, self.runs(piece)))
                room -= len(piece)
                if room <= 0:
                    yield from self.release(held)
                    held, room = [], PIECE_CHARS
        yield from self.release(held)

    def release(self, held: list[tuple[int, list[str]]]) -> Iterator[tuple[int, bytes, str]]:
        runs = set().union(*(r for _, r in held))
        new = runs.difference(self.codes)
        if len(self.codes) + len(new) > KNOWN_WORDS:
            self.codes, self.tokens, new = {}, {}, runs
        self.codes |= {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.tokens |= {t: t for t in self.special}
        # Words with punctuation beside them are put together from their parts and remembered as well.
        parts = {r: SPLIT.findall(r) for r in new.difference(self.special)}
        self.learn(set().union(*parts.values()).difference(self.codes))
        for run, words in parts.items():
            if len(words) > 1:
                self.codes[run] = b"".join(map(self.codes.__getitem__, words))
                if self.decodes:
                    self.tokens[run] = " ".join(map(self.tokens.__getitem__, words))
        for k, runs in held:
            text = " ".join(map(self.tokens.__getitem__, runs)) if self.decodes else ""
            yield k, b"".join(map(self.codes.__getitem__, runs)), text


SPLIT = regex.compile(WORDS.replace(r"\s", BLANK))


ENCODERS: dict[tuple[int, bool], WordEncoder] = {}


def encoder_for(settings: str, decodes: bool = True) -> WordEncoder:
    """One encoder per Python worker and vocabulary, so that words stay known from batch to batch."""
    key = hash(settings), decodes
    if key not in ENCODERS:
        ENCODERS.clear()
        ENCODERS[key] = WordEncoder(settings, decodes)
    return ENCODERS[key]


def encoded(text: Column, settings: str) -> Column:
    """The token ids and decoded text of ``text`` as a struct (``ids`` array of int, ``decoded`` string)."""

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(settings)
        for texts in batches:
            ids, decoded, sizes = [], [""] * len(texts), np.zeros(len(texts) + 1, np.int32)
            for k, part, text in encoder.encode(t.as_py() or "" for t in texts):
                ids.append(part)
                sizes[k + 1] += len(part) // 4
                decoded[k] = f"{decoded[k]} {text}" if decoded[k] and text else decoded[k] or text
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(sizes.cumsum(dtype=np.int32)), flat)
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return encode(text)


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of its whole ``text``, and ``decoded``, the text they decode to.

    ``vocabulary`` is a tokenizer file (default: the word-level one in ``TOKENIZER_DIR``), read once where the
    job is planned.  Null and empty texts have no ids and decode to an empty text; repeated rows are encoded
    alike; an empty table stays empty.  Columns named ``ids`` or ``decoded`` are replaced.
    """
    with open(vocabulary or word_file(), encoding="utf-8") as f:
        settings = f.read()
    return (
        docs.withColumn("_encoded", encoded(F.col("text"), settings))
        .withColumns({"ids": F.col("_encoded.ids"), "decoded": F.col("_encoded.decoded")})
        .drop("_encoded")
    )
