"""Toxicity by a weighted finite-state grammar of clauses.

Words are read as symbols: insult, threat, target, negation, reporting verb or other.  Three small transducers
rewrite the symbols of a clause in turn: negation softens the insult that follows, reported speech marks what
somebody else said, and a target turns an insult or threat into an attack.  They are composed into one machine,
whose output weights add up to the clause's score.  A document's evidence is the sum over its clauses.

The insult patterns beyond a short list are learned from labelled rows, as word beginnings that toxic texts use
in many contexts and clean texts hardly ever; the clearer the difference, the more a pattern weighs.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word beginnings of direct insults.
INSULTS = ("idiot", "imbecile", "moron", "scumbag", "worthless", "pathetic", "loser", "stupid")
THREATS = ("kill", "hurt", "destroy", "strangle", "stab", "murder")
TARGETS = frozenset("you your yours yourself he him she her they them these those u ur".split())
NEGATIONS = frozenset("not no never nobody isn't aren't wasn't don't nicht kein keine ne pas jamais nunca".split())
REPORTS = frozenset("said says say wrote writes claimed claims called calls quoted quotes reported alleged".split())

CLAUSE_ENDS = re.compile(r"[.!?;\n]")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")

# A transducer maps (state, symbol) to (next state, symbol written); what it doesn't name stays as it is.
Transducer = dict[tuple[str, str], tuple[str, str]]

SYMBOLS = ("insult", "threat", "target", "negation", "report", "other")
# A negation softens insults and threats among the next three words.
NEGATION: Transducer = {("", "negation"): ("3", "other")} | {
    (left, s): ({"3": "2", "2": "1", "1": ""}[left], f"soft {s}" if s in ("insult", "threat") else s)
    for left in "321" for s in SYMBOLS if s != "negation"} | {(left, "negation"): ("3", "other") for left in "321"}
# After a reporting verb, the rest of the clause is somebody else's.
REPORTED: Transducer = {("", "report"): ("on", "other")} | {
    ("on", s): ("on", f"soft {s.removeprefix('soft ')}") for s in ("insult", "threat", "soft insult", "soft threat")}
# A target before or right after makes an attack; a threat alone is none.
TARGETED: Transducer = {
    ("", "target"): ("aimed", "other"), ("", "threat"): ("open", "other"), ("", "soft threat"): ("soft open", "other"),
    ("aimed", "insult"): ("aimed", "attack"), ("aimed", "threat"): ("open", "other"),
    ("open", "target"): ("aimed", "attack"), ("soft open", "target"): ("aimed", "soft attack"),
    ("open", "insult"): ("aimed", "attack")}
WEIGHTS = {"insult": 1.0, "attack": 1.5, "soft insult": 0.5, "soft attack": 0.3}


def compose(*steps: Transducer) -> dict[tuple[str, ...], dict[str, tuple[tuple[str, ...], float]]]:
    """One machine that runs all ``steps`` at once: per state and symbol, the next state and the weight written."""
    start = ("",) * len(steps)
    machine: dict = {}
    waiting = [start]
    while waiting:
        state = waiting.pop()
        if state in machine:
            continue
        machine[state] = {}
        for symbol in SYMBOLS:
            after, written = [], symbol
            for at, step in zip(state, steps):
                to, written = step.get((at, written), (at, written))
                after.append(to)
            machine[state][symbol] = (tuple(after), WEIGHTS.get(written, 0.0))
            waiting.append(tuple(after))
    return machine


MACHINE = compose(NEGATION, REPORTED, TARGETED)


@dataclass
class ToxicityModel:
    """Insult and threat word beginnings, and the line that turns evidence into a probability."""

    insults: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 1.0))
    threats: dict[str, float] = field(default_factory=lambda: dict.fromkeys(THREATS, 1.0))
    slope: float = 4.0
    offset: float = -2.0

    def finder(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for symbol, words in (("threat", self.threats), ("insult", self.insults)):
            for word, weight in words.items():
                found.add_word(word, (symbol, weight, len(word)))
        found.make_automaton()
        return found

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(evidence) + self.offset))))


def evidence(text: str, finder: ahocorasick.Automaton) -> float:
    """Total weight of the clauses of ``text``; clauses without an insult or threat weigh nothing."""
    text = text.lower()
    marks = {}
    for end, (symbol, weight, size) in finder.iter(text):
        start = end - size + 1
        if not start or not text[start - 1].isalpha():
            marks[start] = symbol, weight
    total, done = 0.0, 0
    for mark in sorted(marks):
        if mark < done:
            continue  # its clause is scored
        start = 1 + max(text.rfind(c, done, mark) for c in ".!?;\n")
        end = CLAUSE_ENDS.search(text, mark)
        start, done = max(start, done), end.start() if end else len(text)
        state = ("",) * 3
        for word in WORD.finditer(text, start, done):
            symbol, strength = marks.get(word.start()) or (symbol_of(word[0]), 1.0)
            state, weight = MACHINE[state][symbol]
            total += weight * strength
    return total


def symbol_of(word: str) -> str:
    return ("target" if word in TARGETS else "negation" if word in NEGATIONS else
            "report" if word in REPORTS else "other")


def learn_insults(texts: Iterable[str], labels: Iterable[int], least: int = 4, most: int = 8,
                  surprise: float = 6.0, ratio: float = 20.0) -> dict[str, float]:
    """Word beginnings that toxic texts use far more than clean ones, with weights up to 1.

    A beginning counts once per word before it, so that copies of a text do not add up.  Its share of the words
    of toxic texts must be ``ratio`` times that of clean texts; the weight grows with that ratio's logarithm.  It
    needs so many contexts that all being toxic by chance has a probability below ten to the minus ``surprise``.
    """
    contexts: dict[str, set[str]] = defaultdict(set)
    clean: Counter[str] = Counter()
    sizes = [1, 1]
    for text, label in zip(texts, labels):
        words = WORD.findall(text.lower())
        sizes[label] += len(words)
        for before, word in zip(["", *words], words):
            for size in range(least, min(most, len(word)) + 1):
                if label:
                    contexts[word[:size]].add(before)
                else:
                    clean[word[:size]] += 1
    needed = surprise / max(0.1, -math.log10(sizes[1] / sum(sizes)))
    scale = sizes[0] / sizes[1]
    found = {p: (len(c) * math.log10(r), r) for p, c in contexts.items()
             if len(c) >= needed and (r := len(c) * scale / (clean[p] + 0.1)) >= ratio}
    kept: dict[str, float] = {}
    for p in sorted(found, key=lambda p: (-found[p][0], -len(p), p)):  # the best of those that extend each other
        if not any(p.startswith(q) or q.startswith(p) for q in kept):
            kept[p] = min(1.0, math.log10(found[p][1]) / 3)
    return kept


def fit_line(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve over log evidence, both classes weighing the same."""
    x, slope, offset = np.log1p(values), 4.0, -2.0
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum()))
    for _ in range(3000):
        miss = share * (labels - 1 / (1 + np.exp(-(slope * x + offset))))
        slope += 2.0 * ((miss * x).sum() - 1e-3 * slope)
        offset += 2.0 * miss.sum()
    return float(slope), float(offset)


def learn_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = 1500, clean: int = 4500) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (columns ``doc_id`` and ``toxic``) marks 1 or 0.

    It is fitted to a bounded sample: at most ``toxic`` labels of 1 and ``clean`` of 0, drawn by a hash of the id,
    and of each text at most 10,000 characters from a random place.  Only the sample's ids, never texts, are sent
    to where the texts lie.  Null texts and labels are left out; without labels of both kinds the model keeps its
    built-in list.
    """
    luck = F.xxhash64("doc_id")
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(luck, "doc_id").limit(size)
             for label, size in ((1, toxic), (0, clean))]
    start = F.pmod(F.xxhash64("text"), F.greatest(F.char_length("text") - 10_000, F.lit(1))).cast("int") + 1
    rows = (
        docs.where(F.col("text").isNotNull()).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
        .select(F.substring(F.col("text"), start, F.lit(10_000)).alias("text"), "toxic")
        .limit(toxic + clean).collect()
    )
    texts, labels = [r["text"] for r in rows], [int(r["toxic"]) for r in rows]
    if len(set(labels)) < 2:
        return ToxicityModel()
    model = ToxicityModel(dict.fromkeys(INSULTS, 1.0) | learn_insults(texts, labels))
    finder = model.finder()
    model.slope, model.offset = fit_line(np.array([evidence(t, finder) for t in texts]), np.array(labels))
    return model


def scored(text: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = model.finder()
        for texts in batches:
            yield pa.array([model.probability(evidence(t.as_py() or "", finder)) for t in texts], pa.float64())

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that its whole ``text`` is toxic, and ``predicted`` (1 from 0.5 on).

    Null and empty texts have no evidence and get the lowest score; repeated rows are scored alike; an empty
    table stays empty.  Columns named like a result are replaced.
    """
    return docs.withColumn("score", scored(F.col("text"), model)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
