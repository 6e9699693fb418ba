"""The corpus operators on small rows built here, held against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from palletry.llm import neardup, quality
from palletry.llm.bpe import WordEncoder, encode_texts, word_file
from palletry.llm.common import PART_BYTES, in_parts
from palletry.llm.exact import chunks, find_copies, one_space
from palletry.llm.html import PageTree, extract_text
from palletry.llm.language import identify_languages, learn_languages, train
from palletry.llm.licenses import NOTICES, find_licenses
from palletry.llm.neardup import confirmed, find_near_copies
from palletry.llm.packing import RunEncoder, pack_pieces, plan_sequences, token_pieces
from palletry.llm.quality import judge_quality
from palletry.llm.toxicity import ToxicityModel, evidence, learn_insults, score_toxicity
from palletry.llm.urls import judge_urls

DRAW = random.Random(3)
VOCABULARY = ["".join(DRAW.choices("abcdefghiklmnoprstuvw", k=DRAW.randint(2, 8))) for _ in range(4000)]


def prose(words: int, seed: int) -> str:
    """Made-up text for the tests."""
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def table(spark, texts, more=""):
    """Documents numbered from 0, with columns whose names clash with results."""
    rows = [(i, t, "x", 1.5, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, length double, rule string")


ODD = [None, "", " \n\t", "one", "a b c d", "…!? ###", "ß É 中文 😀", "same words here", "same words here"]


# ---------------------------------------------------------------- tokens


def test_ids_and_decoded_text_match_the_tokenizers_library(spark):
    # Deliberately odd characters, made up for the test.
    letters = "abcdeiorstnhTHE  '\n\t.,!?0129éüßçñÅΣσς中文İ\x1c\x85​😀ªº²Ⅷ"
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices(letters, k=draw.randint(0, 30))) for _ in range(400)]
    texts += ["<|endoftext|> a<|startoftext|>B", "don't I'LL 's", "x" * 3000, prose(20000, 1)]
    reference = Tokenizer.from_file(word_file())
    for row in encode_texts(table(spark, texts)).select("doc_id", "ids", "decoded").collect():
        wanted = reference.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == wanted
        assert row.decoded == reference.decode(wanted, skip_special_tokens=False)


def test_long_texts_are_encoded_in_pieces(monkeypatch):
    monkeypatch.setattr("palletry.llm.bpe.PIECE_CHARS", 50)
    monkeypatch.setattr("palletry.llm.bpe.KNOWN_WORDS", 30)
    with open(word_file(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = [prose(300, 2), "", prose(5, 3)]
    found = [b""] * 3
    for k, ids, _ in encoder.encode(texts):
        found[k] += ids
    reference = Tokenizer.from_file(word_file())
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
        reference.encode(t, add_special_tokens=False).ids for t in texts]


# ---------------------------------------------------------------- packing


def test_pieces_cover_their_documents_and_fill_sequences_without_gaps(spark):
    # Deliberately odd characters, made up for the test; some are newer than the library's tables.
    odd = ["<|startoftext|>a b<|endoftext|><|startoftext|>", "a\x1cb \x1d c\u3000D\x85e", "ΑΣ İ don't", "\u1c89\ua7cb a\U000323af",
           "É, ÿ. ß, Éa,. |a|, | 3, <|ENDOFTEXT|>, it's. x, \u0301y,"]
    texts = ODD + odd + [prose(n, n) for n in (3000, 900, 40, 40, 7000)]
    pieces = token_pieces(table(spark, texts))
    rows = pack_pieces(pieces, rounds=20).collect()
    reference = Tokenizer.from_file(word_file())
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert b"".join(bytes(r.ids) for r in own) == ids
        assert all(r.length == 4096 for r in own[:-1]) and [r.start for r in own] == [4096 * k for k in range(len(own))]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_the_library_merges_each_word_of_a_group_once():
    with open(word_file(), encoding="utf-8") as f:
        encoder = RunEncoder(f.read())
    merges, merged = encoder.merges, []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            merged.extend(word for text in texts for word in text.split())
            return merges.encode_batch_fast(texts, **options)

    encoder.merges = Recorder()
    texts = [prose(2000, 8), prose(2000, 9).title(), prose(2000, 8).replace(" ", ", (") + "!"]
    assert len(list(encoder.encode(texts))) == 3
    assert sorted(merged) == sorted({*" ".join(texts[:2]).lower().split(), ",", "(", "!"})


def test_groups_without_words_and_long_texts_keep_their_ids(monkeypatch):
    monkeypatch.setattr("palletry.llm.bpe.PIECE_CHARS", 50)
    monkeypatch.setattr("palletry.llm.packing.GROUP_CHARS", 120)
    with open(word_file(), encoding="utf-8") as f:
        encoder = RunEncoder(f.read())
    reference = Tokenizer.from_file(word_file())
    for texts in ([], [""], [" \n", ""], [prose(300, 2), "", "1 2", prose(5, 3)], ["中文 " * 300, "\x1c a"]):
        found = [b""] * len(texts)
        for k, ids in encoder.encode(texts):
            found[k] += ids
        assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
            reference.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_plan_uses_every_piece_and_nearly_fills_sequences(seed):
    draw = np.random.default_rng(seed)
    counts = np.bincount(np.minimum(512, draw.lognormal(4, 1, 20000).astype(int) + 1), minlength=513)
    plan = plan_sequences(counts, rounds=100)
    assert (sum(n * mix for mix, n in plan) == counts).all()
    assert all(mix @ np.arange(513) <= 512 for mix, _ in plan)
    assert sum(n for _, n in plan) <= 1.01 * np.ceil(counts @ np.arange(513) / 512)


# ---------------------------------------------------------------- copies


def test_exact_copies_match_a_plain_comparison(spark):
    long = prose(4000, 5)
    texts = [*ODD, "same \t words\nhere", long, long.replace(" ", "\n  "), long + " ", long[:-1], " \n", None]
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    wanted = {(i, g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in find_copies(table(spark, texts)).collect()} == wanted
    # Digests that stand for several chunks do not join different texts.
    weak = find_copies(table(spark, texts), digest=lambda chunk: bytes([len(chunk) % 2]))
    assert {tuple(r) for r in weak.collect()} == wanted
    assert find_copies(table(spark, texts).limit(0)).count() == 0


def test_chunks_join_to_the_text_and_move_with_it():
    text = one_space(prose(20000, 6).encode())
    assert b"".join(chunks(text)) == text
    moved = chunks(b"new start " + text)
    assert len(set(moved) & set(chunks(text))) > 0.8 * len(moved)


def near_copy_groups(texts, percent=85):
    """Plain all-pairs comparison."""
    sets = []
    for t in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    return {(i, len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def test_near_copies_match_all_pairs(spark):
    draw = random.Random(9)

    def edited(text: str, times: int) -> str:
        words = text.split()
        for _ in range(times):
            words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
        return " ".join(words)

    passage = prose(70, 50)
    texts = [*ODD, "SAME words here"]
    texts += [edited(prose(150, k % 6), draw.randint(0, 4)) for k in range(50)]  # groups at and around the limit
    texts += [f"{passage} {prose(40, 100 + k)}" for k in range(45)]  # a passage that many share
    texts += [edited(prose(9, 60), k % 2) for k in range(6)]
    draw.shuffle(texts)
    assert {tuple(r) for r in find_near_copies(table(spark, texts), percent=85).collect()} == near_copy_groups(texts)
    assert find_near_copies(table(spark, texts).limit(0)).count() == 0


def test_copies_of_one_text_are_joined_without_their_pairs(spark, monkeypatch):
    # Each copy is alike the text it was made from, but no two copies are alike.  Some end in a line of other texts.
    first, line = prose(400, 50).split(), prose(20, 51)
    texts = [" ".join(first)]
    for k in range(80):
        copy = list(first)
        for at in random.Random(k).sample(range(5, 395), 4 if k % 4 == 0 else 6):
            copy[at] = f"other{k}"
        texts.append(" ".join(copy) + (f" {line}" if k % 4 == 0 else ""))
    texts += [f"{prose(60, 100 + k)} {line}" for k in range(100)]
    compared = []

    def counted(pairs, *rest):
        compared.append(pairs.distinct().count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(neardup, "confirmed", counted)
    found = find_near_copies(table(spark, texts), percent=85).collect()
    assert {r.doc_id for r in found if r.component_id == 0} == set(range(81))
    assert sum(compared[1:]) < 10, "after the first comparisons hardly a text is left to compare"


def test_pairs_of_a_large_groups_centre_are_dealt_out_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "PAIRS_TOGETHER", 10)
    pairs = [(k, 900) for k in range(400)] + [(900, 901 + k) for k in range(400)] + [(5, 7)]
    values = spark.createDataFrame([(k, f"text {k}") for k in range(1400)] + [(None, "x")], "id long, text string")
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in options}
    try:
        for k, v in options.items():
            spark.conf.set(k, v)
        found = neardup.side_by_side(spark.createDataFrame(pairs, "a long, b long"), values, "text")
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted((r.a, r.b, r.left, r.right) for r in rows) == sorted((a, b, f"text {a}", f"text {b}") for a, b in pairs)
    assert max(sum(r.task == t for r in rows) for t in range(8)) < 300


# ---------------------------------------------------------------- languages, toxicity, quality


SYLLABLES = {"aa": "ka lo mi ta ru po", "bb": "sch ber ung ein zt ge"}


def spoken(language: str, words: int, seed: int) -> str:
    """Invented words of an invented language."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[language].split(), k=3)) for _ in range(words))


def test_language_of_texts_not_trained_on(spark):
    rows = [(spoken(x, 60, k), x) for k in range(60) for x in SYLLABLES] + [(None, "aa"), ("text", None)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "bb"]
    texts = [*ODD[:3], "12 ?!", *(spoken(x, 300, 900 + k) for k in range(10) for x in SYLLABLES)]
    found = {r.doc_id: r for r in identify_languages(table(spark, texts), model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in range(4)] == [("und", 0.0)] * 4
    assert [found[i].lang_pred for i in range(4, 24)] == ["aa", "bb"] * 10
    assert all(0.5 < found[i].score <= 1 for i in range(4, 24))
    none = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(table(spark, ["words"]), none).first().lang_pred == "und"


def test_gradients_match_finite_differences():
    model = train([spoken(x, 9, 1) for x in SYLLABLES], list(SYLLABLES), units=3, steps=1)
    text = np.random.default_rng(0).integers(97, 101, (5, 4)).astype(np.uint8)
    labels = np.array([0, 1, 1, 0])

    def loss() -> float:
        return -np.log(model.label_positions(text)[:, labels, np.arange(4)]).mean()

    for array, grad in zip(model.arrays(), model.step(text, labels)):
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        array[place] += 1e-2
        high = loss()
        array[place] -= 2e-2
        assert (high - loss()) / 2e-2 == pytest.approx(grad[place], rel=0.05, abs=1e-4)
        array[place] += 1e-2


def test_clauses_weigh_more_when_aimed_and_less_when_denied_or_quoted():
    finder = ToxicityModel().finder()
    plain, aimed, denied, quoted = (evidence(t, finder) for t in (  # made up for the test
        "what an idiot", "you idiot", "not an idiot", "they wrote that the clerk is an idiot"))
    assert aimed > plain > denied > 0 and plain > quoted
    assert evidence("kill the lights", finder) == 0 < evidence("i will kill you", finder)


def test_insults_are_learned_as_word_beginnings(spark):
    clean = [prose(80, k) for k in range(200)]
    toxic = [f"{prose(20, 500 + k)} zuxxor{'abcdefgh'[k % 8]}n {prose(9, 700 + k)} zuxxort" for k in range(40)]
    found = learn_insults(clean + toxic, [0] * 200 + [1] * 40)
    assert any("zuxxort".startswith(p) for p in found)
    model = ToxicityModel(found)
    rows = {r.doc_id: r for r in score_toxicity(table(spark, [*ODD, toxic[0], clean[0]]), model).collect()}
    assert rows[len(ODD)].score > rows[len(ODD) + 1].score == rows[0].score >= 0


def test_text_statistics_match_plain_counts(spark):
    line = "alpha beta gamma delta"
    texts = [*ODD, f"{line}\n{line}\n\n \n{line} # $", " ".join(["x y z"] * 30), prose(200, 8), "a b a b a b a c"]
    for row in judge_quality(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        trios = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, t in enumerate(trios) if trios.count(t) > 1 for j in range(3)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)
    assert judge_quality(table(spark, texts).limit(0)).count() == 0


def test_symbol_noise_is_rejected_and_prose_is_kept(spark):
    good = [prose(120, k) for k in range(300)]
    noisy = [" ".join(w + DRAW.choice(["###", "%%%", "$$$"]) for w in prose(120, 900 + k).split()) for k in range(30)]
    kept = {r.doc_id for r in judge_quality(table(spark, good + noisy)).where("kept").collect()}
    assert kept == set(range(300))


def test_rare_junk_is_rejected_in_a_large_vocabulary(spark):
    def invented(k: int, words: int, end: str) -> str:
        draw = random.Random(k)
        return " ".join("".join(draw.choices("abcdefghij", k=6)) + end for _ in range(words))

    good = [invented(k % 400, 400, "") for k in range(800)]
    junk = [invented(1000 + k % 4, 100, "###") for k in range(8)]  # made up for the test
    kept = {r.doc_id for r in judge_quality(table(spark, good + junk)).where("kept").collect()}
    assert kept == set(range(800))


def test_as_many_common_runs_as_fit_are_weighed_without_a_shuffle(spark):
    # Made-up counts: a few runs are very common, most occur about equally often, some once.
    raw = [50_000] * 3 + [40 + k % 3 for k in range(900)] + [1] * 500
    counts = spark.createDataFrame([(k, n, n // 2) for k, n in enumerate(raw)], "run long, raw long, target long")
    for most, common in ((2, 0), (902, 3), (1000, 903), (5000, 1403)):
        wanted, total, target = quality.commonest(counts, most)
        assert (counts.where(wanted).count(), total, target) == (common, sum(raw), sum(n // 2 for n in raw))
    assert quality.commonest(counts.limit(0), 10)[1:] == (0, 0)


def test_scores_do_not_depend_on_how_runs_are_weighed(spark, monkeypatch):
    texts = ODD + [prose(60 + k, k % 20) for k in range(40)] + ["#$ %& " * 40]

    def scores():
        return {r.doc_id: r.score for r in judge_quality(table(spark, texts)).collect()}

    sent = scores()
    assert len(sent) == len(texts)
    for most in (0, 300):
        monkeypatch.setattr(quality, "MOST_COMMON", most)
        assert scores() == pytest.approx(sent)


def test_prose_in_scripts_without_case_is_kept(spark):
    draw = random.Random(4)
    scripts = ["ابتدرسمن", "कानीमेरु", "가나다라마바사"]  # made-up words of Arabic, Hindi, Korean letters
    words = [["".join(draw.choices(s, k=4)) for _ in range(60)] for s in scripts]
    texts = [prose(120, k) for k in range(100)] + [" ".join(draw.choices(w, k=120)) for w in words for _ in range(20)]
    assert judge_quality(table(spark, texts)).where("kept").count() == len(texts)


# ---------------------------------------------------------------- pages, urls, licenses


def test_main_text_of_pages_laid_out_differently(spark):
    words = prose(40, 4)
    pages = {  # made-up pages
        f"<html><head><title>t</title></head><body><nav><a href='/'>home</a></nav><article><h1>A &amp; B</h1><p>{words}"
        f"<script>x()</script></p><p>one<b>two</b> &eacute;</p></article><footer>&copy; us</footer></body></html>":
            f"A & B {words} onetwo é",
        f"<body><div class='menu'><a href='/'>home</a></div><div id='content'><p>{words}</p><p>Yes.</p></div>"
        f"<div class='comments'><p>first!</p></div></body>": f"{words} Yes.",
        f"<main><p>{words}<p>unclosed": f"{words} unclosed",
        "<script>only()</script>": "", "": "", None: "",
    }
    rows = [(i, p, "old") for i, p in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).orderBy("page_id")
    assert [r.text for r in found.collect()] == list(pages.values())


def test_malformed_pages_give_their_text(spark):
    words = prose(40, 5)
    # Pages made up for the test, with marks of other programs, unknown sections and tags that never match.
    pages = [f"<div data-main='js/app'><article><p>{words}</p></article></div>", f"<article data-main><p>{words}</p></article>",
             f"<article><![foo[ b ]]><p>{words}</p><![1]></article>", f"<article><p>{words}</p><![", f"<article><p>{words}</p></",
             f"<article><p>{words}</p><!x><!-- --!></article>"]
    found = extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id int, html string")).orderBy("page_id").collect()
    assert all(r.text.startswith(words) for r in found)


@pytest.mark.parametrize("tag", ["div", "h1", "center", "li", "p", "span"])
def test_tags_without_an_end_take_time_in_proportion(tag):
    begun = time.process_time()
    nodes = PageTree("<p><li>" + f"<{tag}>x</q></section>" * 20_000).nodes
    assert len(nodes) >= 3
    assert time.process_time() - begun < 5


def test_url_verdicts_match_a_plain_search(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"),
             ("example.net", "/en/", "block"), ("Org", "/fr/", "allow"), ("", "/", "block"), (None, "/", "block"),
             ("com", "", "block")]
    hosts = ["net", "example.net", "a.example.net", "b.a.EXAMPLE.net", "xample.net", "org", "x.org", "com", "netx.com:80", ""]
    paths = ["", "/", "/en/", "/en/xy?/fr/", "/fr/#x", "?a"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] * 2 + ["http://a.example.net/en/"] * 90 + [None, "", "no scheme"]
    frame = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "id long, url string, host int")
    found = judge_urls(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for row in found:
        match = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [(len(h + p), h + p, "block" if (h, p, "block") in rules else v) for h, p, v in rules
                if h and f".{host}".endswith(f".{h.lower()}") and path.startswith(p)]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *max(fits, default=(0, None, "allow"))[1:])
    none = judge_urls(frame, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r.verdict for r in none.collect()} == {"allow"}


def test_license_notices_are_found_within_texts(spark):
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    gpl = "This work is licensed under the GNU General Public License, version 3."
    texts = [*ODD, f"{prose(30, 1)}.\n{gpl}\n{prose(30, 2)}", f"{prose(12, 3)}. {gpl.upper()} {prose(9, 4)}",
             "All rights reserved.", "all rights", f"{prose(9, 1)}\nLicensed under CC BY-NC 4.0.\nAll rights reserved."]
    n = len(ODD)
    found = {(r.doc_id, r.license) for r in find_licenses(table(spark, texts), notices).collect()}
    assert found == {(n, "GPL-3.0"), (n + 1, "GPL-3.0"), (n + 2, "proprietary"), (n + 4, "CC-BY-NC-4.0"),
                     (n + 4, "proprietary")}
    assert find_licenses(table(spark, texts), notices.limit(0)).count() == 0


def licenses_in(spark, texts):
    """The licenses found in each text."""
    notices = spark.createDataFrame(NOTICES, "license string, notice string")
    found = [set() for _ in texts]
    for row in find_licenses(table(spark, texts), notices).collect():
        found[row.doc_id].add(row.license)
    return found


def test_license_notices_are_found_in_mid_sentence(spark):
    around = [(prose(20, k), prose(20, 50 + k)) for k in range(20)]
    texts = ["This dataset is licensed under CC BY 4.0.",
             "Our code is licensed under the Apache License, Version 2.0 and may be used freely.",
             *(f"{a} released under the MIT License, {b}" for a, b in around)]
    assert licenses_in(spark, texts) == [{"CC-BY-4.0"}, {"Apache-2.0"}, *[{"MIT"}] * 20]


def test_license_notices_are_found_across_line_breaks(spark):
    wrapped = ["This work is licensed under the\nGNU General Public License, version 3.", "Released under\nthe MIT License.",
               "# Licensed under the Apache\n# License, Version 2.0.", "Licensed under CC\r\nBY 4.0.", "All rights\nreserved."]
    texts = [f"{prose(20, k)}.\n{w}\n{prose(20, 50 + k)}" for k, w in enumerate(wrapped)]
    assert licenses_in(spark, texts) == [{"GPL-3.0"}, {"MIT"}, {"Apache-2.0"}, {"CC-BY-4.0"}, {"proprietary"}]


def test_license_texts_and_headers_are_found_whole_and_partly_changed(spark):
    whole = {name: text for name, text in NOTICES if len(text) > 600}
    draw = random.Random(2)

    def changed(text: str) -> str:
        words = text.split()
        for _ in range(len(words) // 50):
            words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
        return " ".join(words)

    header = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU "
              "General Public License as published by\n# the Free Software Foundation; either version 2 of the License, "
              "or\n# (at your option) any later version.\n")
    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"]
    texts = [header, *(whole[n] for n in names), *(f"{prose(30, 1)}\n{changed(whole[n])}" for n in names)]
    assert licenses_in(spark, texts) == [{"GPL-2.0"}, *({n} for n in names * 2)]
    half = whole["MIT"][: len(whole["MIT"]) // 2]
    assert licenses_in(spark, [half]) == [set()]


def test_large_batches_are_worked_on_in_parts_and_their_memory_is_given_back():
    def held() -> int:
        with open("/proc/self/status") as f:
            return int(re.search(r"RssAnon:\s+(\d+)", f.read())[1]) << 10

    texts = pa.array([f"{k} made up " * 800 for k in range(8000)] + [None])
    before, seen = held(), 0
    for part in in_parts(iter([texts, texts[:0]])):
        assert part.nbytes < 1.2 * PART_BYTES
        assert part.equals(texts.slice(seen, len(part)))
        results = [pc.utf8_upper(part.slice(k, 100)) for k in range(0, len(part), 100)]
        del results
        seen += len(part)
    assert seen == len(texts)
    assert held() - before < 4 * PART_BYTES < texts.nbytes


def test_no_row_is_lost_between_parts_of_a_batch(spark):
    texts = [prose(300_000, 1), None, prose(300_000, 2), "", prose(300_000, 1), prose(60, 3), prose(300_000, 2) + " end"]
    assert sum(len(t or "") for t in texts) > PART_BYTES
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.keep_id for r in find_copies(docs).collect()} == {0: 0, 1: 1, 2: 2, 3: 1, 4: 0, 5: 5, 6: 6}
    near = {r.doc_id: r.component_id for r in find_near_copies(docs).collect()}
    assert near == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0, 5: 5, 6: 2}
    lengths = {r.doc_id: r.n for r in token_pieces(docs).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()}
    reference = Tokenizer.from_file(word_file())
    assert lengths == {k: len(reference.encode(t or "", add_special_tokens=False).ids) + 1 for k, t in enumerate(texts)}


def test_copy_stages_keep_one_row_of_each_text(spark, tmp_path):
    import corpus_pipeline

    texts = [prose(60, k) for k in range(4)]
    rows = [(7, texts[0]), (7, texts[0]), (3, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (9, texts[3])]
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"_row": F.lit(1), "file": F.lit("f")})
    made.repartition(3).write.parquet(str(tmp_path / "docs"))
    for docs in (made, spark.read.parquet(str(tmp_path / "docs"))):
        for stage in (corpus_pipeline.keep_one_copy, corpus_pipeline.keep_one_near_copy):
            kept = stage(spark, docs, "")
            assert kept.columns == docs.columns
            assert sorted(map(tuple, kept.drop("_row", "file").collect()), key=str) == sorted(
                [(7, texts[0]), (3, texts[1]), (None, texts[2]), (9, texts[3])], key=str)


def test_near_copy_stage_joins_texts_from_four_fifths_on(spark):
    import corpus_pipeline

    words = prose(104, 5).split()
    texts = [" ".join(words), " ".join([*words[:94], *prose(10, 6).split()])]  # 90 of 110 shingles in common
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()] == [0]


def test_language_stage_keeps_texts_when_no_language_is_named(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(0, prose(60, 1), None), (1, "12 ?!", None), (2, None, None), (3, "中文", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 3}


def test_pipeline_keeps_one_clean_document_of_each_group(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = packed.select("doc_id").distinct().join(docs, "doc_id")
    assert 0 < kept.count() < docs.count()
    assert kept.count() == kept.select("text").distinct().count()
    assert zlib.crc32(b"") == 0 and packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
