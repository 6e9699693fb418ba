"""The document manifest against a hash tree built in plain Python."""

from __future__ import annotations

import hashlib
import tempfile

import pytest

from palletry.llm.manifest import check_documents, fold, leaf_digest, read_proofs, write_manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, received string, root string"


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest, and for each leaf the siblings it meets on the way up."""
    paths = [[] for _ in digests]
    places = list(range(len(digests)))
    while len(digests) > 1:
        runs = [digests[k:k + 3] for k in range(0, len(digests), 3)]
        for path, place in zip(paths, places):
            path.extend(d for k, d in enumerate(runs[place // 3]) if k != place % 3)
        digests = [h("".join(r)) for r in runs]
        places = [p // 3 for p in places]
    return digests[0], paths


def checked(spark, rows):
    """Results by leaf; ``root`` is a column of the input whose name clashes with a result's."""
    docs = spark.createDataFrame([(*r, "clash") for r in rows], COLUMNS)
    return check_documents(docs, tempfile.mkdtemp(prefix="manifest-") + "/m").collect()


@pytest.mark.parametrize("sizes", [[1], [1, 1], [3, 1, 82], [250, 4, 2, 9, 81, 27, 28], [1] * 90])
def test_proofs_match_a_plain_tree(spark, sizes):
    # Texts and their altered copies are made up for the test.
    rows = [(n * 7 % 501 - 3, None if s == 0 else "é" * (s % 2) + str(s), None if n % 3 else "fr", n if n % 5 else None,
             None if n % 11 == 0 else f"línea {n}\n", None if n % 11 == 0 else f"línea {n}" + "\n" * (n % 2))
            for s, size in enumerate(sizes) for n in range(size)]
    trees = {}
    for r in sorted(rows, key=lambda r: r[0]):
        trees.setdefault((r[1] is not None, (r[1] or "").encode()), []).append(r)
    order = sorted(trees)
    built = {k: tree([leaf(*r[:5]) for r in trees[k]]) for k in order}
    root, upper = tree([built[k][0] for k in order])
    expected = {}
    for above, k in zip(upper, order):
        for r, path in zip(trees[k], built[k][1]):
            good = r[4] == r[5]
            expected[leaf(*r[:5])] = (r[0], built[k][0], root, h("".join(path + above)), good)
    found = checked(spark, rows)
    assert len(found) == len(rows)
    assert {r.leaf: (r.doc_id, r.subroot, r.root, r.proof_sha256, r.verified) for r in found} == expected
    assert all((r.folded_root == root) == r.verified for r in found)


def test_repeated_rows_and_missing_ids_are_leaves_of_their_own(spark):
    rows = [(None, None, None, None, None, None)] * 2 + [(5, "a", "en", 1, "x", "x")] * 200 + [(5, "a", "en", 1, "", "y")]
    found = checked(spark, rows)
    assert len(found) == len(rows)
    assert sum(r.verified for r in found) == len(rows) - 1


def test_an_empty_table_has_no_proofs(spark):
    assert checked(spark, []) == []


def test_proofs_of_one_source_can_be_asked_for(spark):
    docs = spark.createDataFrame([(n, f"s{n % 4}", f"text {n}") for n in range(400)], "doc_id long, source string, text string")
    folder = tempfile.mkdtemp(prefix="manifest-") + "/m"
    write_manifest(docs.select("source", "doc_id", leaf_digest(docs.doc_id, docs.text).alias("digest")), folder)
    proofs = read_proofs(spark, folder, docs.select("source").where("source = 's2'"))
    rows = proofs.withColumn("again", fold(proofs.digest, proofs.path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(2, 400, 4))
    assert {r.again for r in rows} == {rows[0].root}
