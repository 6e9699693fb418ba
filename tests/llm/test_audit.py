"""The filter audit against a plain count over all orders."""

from __future__ import annotations

import itertools
import random
import re
import tempfile
from collections import Counter, defaultdict

import pytest

from palletry.llm.audit import audit_filters

DOCS = "doc_id long, lang string, text string, mask int, n string"


def texts(draw: random.Random) -> list[str | None]:
    """Made-up texts that fail different filters."""
    words = [f"w{k}" for k in range(400)]
    out = [None, "", "short", "a | b"]
    for _ in range(25):
        text = " ".join(draw.choices(words if draw.random() < 0.6 else words[:60], k=draw.choice([150, 199, 200, 230])))
        text = draw.choice([str.upper, str.title, str, str])(text)
        out.append(text + draw.choice(["", "", "\n#", " \t*"]))
    return out


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {f for f, bad in fails.items() if bad}


def plain(rows: list[tuple], labels: list[tuple]) -> dict:
    lowest = {}
    for i, _, text, *_ in rows:
        if i is not None:
            lowest[text or ""] = min(i, lowest.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    fails = [(lang or "", i, failed(text or "") | ({"E"} if i is not None and i > lowest[text or ""] else set()))
             for i, lang, text, *_ in rows]
    out, shapley = defaultdict(Counter), Counter()
    for part, i, bad in fails:
        for order in map("".join, itertools.permutations("ABCDE")):
            gone = min((order.index(f) for f in bad), default=9)
            for at, f in enumerate(order):
                out[part, order, at + 1].update(
                    kept=gone > at, removed=gone == at, redundant=f in bad and gone < at, unique_fails=bad == {f},
                    good_lost=gone == at and i in good, toxic_lost=gone == at and i in toxic)
                shapley[part, f] += gone == at
    names = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
    return {k: (*(c[n] for n in names), shapley[k[0], k[1][k[2] - 1]]) for k, c in out.items()}


def found(df) -> dict:
    return {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}


@pytest.mark.parametrize("seed,batches", [(1, 1), (2, 3), (3, 7)])
def test_audit_matches_a_plain_count_in_any_order_of_files(spark, seed, batches):
    draw = random.Random(seed)
    pool = texts(draw)
    rows = [(draw.choice([None, *range(300)]), draw.choice(["en", "fr", None, ""]), draw.choice(pool), 1, "clash")
            for _ in range(250)]
    rows += [(draw.randint(0, 50), "en", "copied in many files", 1, "clash") for _ in range(60)] + rows[:20]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 300, 2)]
    folder = tempfile.mkdtemp(prefix="audit-")
    rows.sort(key=lambda r: -(r[0] or 0))  # small ids arrive late
    for k in range(0, len(rows), 50):
        spark.createDataFrame(rows[k:k + 50], DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/docs")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = found(audit_filters(spark, f"{folder}/docs", marks, f"{folder}/state", batches))
    assert got == plain(rows, labels)


def test_new_files_are_added_and_take_back_what_they_precede(spark):
    folder = tempfile.mkdtemp(prefix="audit-")
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 1)], "doc_id long, quality int, toxic int")
    rows = []
    for ids in [(9, 30), (5, 5, 40), (7,), (1, 5)]:
        rows += [(i, "fr" if i == 5 else "en", "the same text", 0, "") for i in ids]
        spark.createDataFrame(rows[-len(ids):], DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/docs")
        got = found(audit_filters(spark, f"{folder}/docs", labels, f"{folder}/state"))
        again = found(audit_filters(spark, f"{folder}/docs", labels, f"{folder}/state"))
        assert got == again == plain(rows, [(1, 1, 0), (9, 0, 1)])


def test_no_documents_give_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="audit-")
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/docs")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark, f"{folder}/docs", labels, f"{folder}/state").collect() == []
