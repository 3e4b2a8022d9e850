"""The hash tree against one built in plain Python. All documents are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from feira.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, path string, node int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(hashes):
    """The root, and for every leaf its siblings (before, after) on each level."""
    paths, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, path in enumerate(paths):
            start = places[i] - places[i] % 3
            path.append((hashes[start : places[i]], hashes[places[i] + 1 : start + 3]))
            places[i] //= 3
        hashes = [digest(*hashes[i : i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0], paths


def proofs_by_hand(rows, received):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0], leaf(r)))
        trees[name] = tree([leaf(r) for r in sources[name]])
    root, tops = tree([trees[name][0] for name in names])
    for name, top in zip(names, tops, strict=True):
        for row, own in zip(sources[name], trees[name][1], strict=True):
            folded = leaf((*row[:4], received(row[4])))
            for before, after in own + top:
                folded = digest(*before, folded, *after)
            proof = digest(*[h for before, after in own + top for h in before + after])
            yield row[0], leaf(row), trees[name][0], root, proof, folded, folded == root


@pytest.mark.parametrize("span", [1, 2, 6])
def test_proofs_match_a_tree_built_by_hand(spark, monkeypatch, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    rows = [(i, "hot" if i % 2 else f"s{i % 12}", "en", i, f"line {i}\nend" if i % 3 else "no break", "x", 1) for i in range(90)]
    rows += [(None, None, None, None, None, None, None), (91, None, "en", 1, "é漢\n", "x", 1), (7, "", "en", 1, "x" * 200_000, "x", 1)]
    rows += rows[5:7]  # repeated rows
    docs = spark.createDataFrame(rows, COLUMNS)
    received = F.replace("text", F.lit("\n"), F.lit(""))
    got = [tuple(r) for r in manifest.document_proofs(docs, received).collect()]
    want = list(proofs_by_hand(rows, lambda t: t and t.replace("\n", "")))
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {r[-1] for r in got} == {True, False}


def test_few_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "", 0)], COLUMNS)
    (row,) = manifest.document_proofs(docs).collect()
    assert (row.leaf, row.proof_sha256, row.verified) == (row.root, digest(), True)
    assert manifest.document_proofs(docs.limit(0)).collect() == []
