"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in windows, once forwards and once backwards, and gives every position a
probability per language; a document's probabilities are the mean over its letters.  It is trained where the job
is planned, by backpropagation through time on a bounded sample of labelled texts, and travels to the tasks as a
few small arrays.  Every byte of every text is read; texts never leave their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes read in one go, and windows read side by side; the rest of a text's last window is blank.
WINDOW, SIDE_BY_SIDE = 256, 2048

#: No language: the text has no letter.
NONE = "und"

LETTER = regex.compile(r"\p{L}")
LETTER_BYTES = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class Reader:
    """A gated recurrent layer: per byte the inputs to its reset, update and new-state units, and its feedback."""

    inputs: np.ndarray  # (3 * units, 256)
    feedback: np.ndarray  # (3 * units, units)

    def read(self, text: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
        """The state (units, texts) after each row of ``text``, which holds one position of every text."""
        units = self.feedback.shape[1]
        state = np.zeros((units, text.shape[1]), np.float32)
        for row in text:
            given = self.inputs.take(row, axis=1)
            back = self.feedback @ state
            gates = given[: 2 * units]
            gates += back[: 2 * units]
            np.negative(gates, out=gates)
            np.exp(gates, out=gates)
            gates += 1
            np.reciprocal(gates, out=gates)
            reset, update = gates[:units], gates[units:]
            new = np.tanh(given[2 * units :] + reset * back[2 * units :])
            if keep is not None:
                keep.append((state, reset, update, new, back[2 * units :]))
            state = new + update * (state - new)
            yield state

    def gradients(self, text: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of inputs and feedback, from those of the states: backpropagation through time."""
        units = self.feedback.shape[1]
        feedback, later = np.zeros_like(self.feedback), 0.0
        given = np.empty((len(text), 3 * units, text.shape[1]), np.float32)
        for k in range(len(text) - 1, -1, -1):
            state, reset, update, new, back = kept[k]
            grad = wanted[k] + later
            into_new = grad * (1 - update) * (1 - new**2)
            into_update = grad * (state - new) * update * (1 - update)
            into_reset = into_new * back * reset * (1 - reset)
            given[k] = np.concatenate([into_reset, into_update, into_new])
            through = np.concatenate([into_reset, into_update, into_new * reset])
            feedback += through @ state.T
            later = grad * update + self.feedback.T @ through
        seen = np.eye(256, dtype=np.float32)[text.ravel()]
        return given.transpose(1, 0, 2).reshape(3 * units, -1) @ seen, feedback


@dataclass
class LanguageModel:
    """Two readers and the weights that turn their states at a position into one value per language."""

    languages: list[str]
    forward: Reader
    backward: Reader
    outputs: np.ndarray  # (languages, 2 * units + 1), the last column constant

    def arrays(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.feedback, self.backward.inputs, self.backward.feedback, self.outputs]

    def label_positions(self, text: np.ndarray) -> np.ndarray:
        """Probabilities (positions, languages, texts) for ``text`` (positions, texts) of bytes."""
        units = self.forward.feedback.shape[1]
        values = np.empty((len(text), len(self.languages), text.shape[1]), np.float32)
        for k, state in enumerate(self.forward.read(text)):
            np.matmul(self.outputs[:, :units], state, out=values[k])
        for k, state in enumerate(self.backward.read(text[::-1])):
            values[len(text) - 1 - k] += self.outputs[:, units:-1] @ state + self.outputs[:, -1:]
        np.exp(values, out=values)
        values /= values.sum(1, keepdims=True)
        return values

    def step(self, text: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss over all positions of ``text``, whose columns have ``labels``."""
        ahead, behind = [], []
        states = np.concatenate([
            np.stack(list(self.forward.read(text, ahead))),
            np.stack(list(self.backward.read(text[::-1], behind)))[::-1],
            np.ones((len(text), 1, text.shape[1]), np.float32)], axis=1)
        values = self.outputs @ states
        values = np.exp(values - values.max(1, keepdims=True))
        values /= values.sum(1, keepdims=True)
        values[:, labels, np.arange(len(labels))] -= 1
        values /= text.size
        wanted = self.outputs.T @ values
        units = self.forward.feedback.shape[1]
        return [
            *self.forward.gradients(text, ahead, wanted[:, :units]),
            *self.backward.gradients(text[::-1], behind, wanted[::-1, units:-1]),
            np.einsum("tlb,tsb->ls", values, states)]


def clean_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)


def train(texts: list[str], labels: list[str], units: int = 8, steps: int = 400, seed: int = 5) -> LanguageModel:
    """A model fitted to ``texts`` by Adam, on random windows with every language drawn equally often."""
    draw = np.random.default_rng(seed)
    languages = sorted(set(labels))

    def reader() -> Reader:
        return Reader(draw.normal(0, 0.3, (3 * units, 256)).astype(np.float32),
                      draw.normal(0, 0.3, (3 * units, units)).astype(np.float32))

    model = LanguageModel(languages, reader(), reader(),
                          draw.normal(0, 0.1, (len(languages), 2 * units + 1)).astype(np.float32))
    if len(languages) < 2:
        return model
    length, width = 96, 96
    by_language = [[clean_bytes(t) for t, x in zip(texts, labels) if x == language] for language in languages]
    means = [np.zeros_like(a) for a in model.arrays()]
    squares = [np.zeros_like(a) for a in model.arrays()]
    for step in range(1, steps + 1):
        picked = draw.integers(0, len(languages), width)
        block = np.full((length, width), 32, np.uint8)
        for column, language in enumerate(picked):
            text = by_language[language][draw.integers(0, len(by_language[language]))]
            start = draw.integers(0, max(1, len(text) - length))
            part = text[start : start + length]
            block[: len(part), column] = part
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for array, grad, mean, square in zip(model.arrays(), model.step(block, picked), means, squares):
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            array -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def pooled(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Mean probability of each language over the letters of each text."""
    total = np.zeros((len(texts), len(model.languages)))
    letters = np.zeros(len(texts))
    owners, windows = [], []

    def label() -> None:
        block = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW).T
        counted = LETTER_BYTES[block].astype(np.float32)
        np.add.at(total, owners, np.einsum("tlb,tb->bl", model.label_positions(np.ascontiguousarray(block)), counted))
        np.add.at(letters, owners, counted.sum(0))
        owners.clear()
        windows.clear()

    for k, text in enumerate(texts):
        raw = text.lower().encode("utf-8", "replace")
        for start in range(0, len(raw), WINDOW):
            owners.append(k)
            windows.append(raw[start : start + WINDOW].ljust(WINDOW))
            if len(windows) == SIDE_BY_SIDE:
                label()
    if windows:
        label()
    return total / np.maximum(letters, 1)[:, None]


def learn_languages(labelled: DataFrame, sample: int = 4000, sample_chars: int = 1000,
                    most_languages: int = 500) -> LanguageModel:
    """A model of the languages in ``labelled`` (columns ``text`` and ``lang``).

    It is fitted to a bounded sample: at most ``sample`` rows, of each up to ``sample_chars`` characters from a
    random place.  Rows are drawn with weights that favour rare languages.  Only the ``most_languages`` commonest
    labels are learned.  Null texts and labels are left out.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    sizes = sizes.orderBy(F.desc("_rows"), "lang").limit(most_languages)
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    start = F.pmod(luck, F.greatest(F.char_length("text") - sample_chars, F.lit(1))).cast("int") + 1
    drawn = (
        rows.join(F.broadcast(sizes), "lang")
        .select("lang", F.substring(F.col("text"), start, F.lit(sample_chars)).alias("text"),
                (-F.log((luck + 1) / (1 << 30)) * F.col("_rows")).alias("draw"))
        .orderBy("draw", "text").limit(sample).collect()
    )
    return train([r["text"] for r in drawn], [r["lang"] for r in drawn])


def predicted(text: Column, model: LanguageModel) -> Column:
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            texts = [t.as_py() or "" for t in column]
            found = pooled(model, texts) if model.languages else np.zeros((len(texts), 1))
            best = found.argmax(1)
            known = [bool(model.languages and LETTER.search(t)) for t in texts]
            yield pa.StructArray.from_arrays([
                pa.array([model.languages[k] if ok else NONE for k, ok in zip(best, known)], pa.string()),
                pa.array([min(1.0, float(p)) if ok else 0.0 for p, ok in zip(found.max(1), known)], pa.float64()),
            ], ["lang_pred", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of its whole ``text``, and ``score``, its probability.

    Null texts and texts without a letter get ``und`` and 0, as do all texts if the model knows no language.
    Repeated rows are judged alike; an empty table stays empty.  Columns named like a result are replaced.
    """
    return (
        docs.withColumn("_found", predicted(F.col("text"), model))
        .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")})
        .drop("_found")
    )
