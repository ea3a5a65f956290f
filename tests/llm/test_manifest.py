"""Merkle manifests against a plain tree over small corpora."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, grp string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The root and, for every node, its siblings (before, after) on the way up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            begin = at[i] // 16 * 16
            run, slot = nodes[begin:begin + 16], at[i] - begin
            proof.append((run[:slot], run[slot + 1:]))
            at[i] //= 16
        nodes = [H(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        groups.setdefault(row[1], []).append(row)
    trees = [tree([leaf(r) for r in group]) for group in groups.values()]
    root, above = tree([top for top, _ in trees])
    return {row[0]: (leaf(row), top, root, H(*[h for before, after in proof + up for h in before + after]))
            for group, (top, proofs), up in zip(groups.values(), trees, above) for row, proof in zip(group, proofs)}


@pytest.mark.parametrize("sizes", [(1,), (2,), (16, 1), (17, 16, 1), (300, 33, 1, 1) + (1,) * 16])
def test_manifest_equals_plain_tree(spark, sizes):
    rows, id = [], 0
    for group, size in enumerate(sizes):
        for k in range(size):
            id += 1 + 977 * (k % 3)  # gaps, so that ids lie in several words and shelves
            rows.append((id, None if group == 1 else "" if group == 2 else f"é{group}", None if k % 4 else "en", k, f"text {k}\n" * (k % 5) or None, "x", "y"))
    rows.append((-5, "é0", "en", 3, "an id below zero", None, None))
    rows.append((2 ** 62 + 1, "é0", "en", 3, "an id far from the others", None, None))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.verify(merkle.build(docs), docs).collect()
    assert {r.id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == expected(rows)
    assert all(r.verified and r.folded_root == r.root for r in got) and len(got) == len(rows)


def test_changed_missing_and_repeated_documents(spark):
    rows = [(i, f"s{i % 2}", "en", i, f"text {i}", None, None) for i in range(40)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "s1", "en", 1, "without an id", None, None)], SCHEMA)
    manifest = merkle.build(docs)
    copy = docs.where("doc_id != 7 or doc_id is null").withColumn("text", F.when(F.col("doc_id") == 8, "changed").otherwise(F.col("text")))
    got = {r.id: r for r in merkle.verify(manifest, copy).collect()}
    assert set(got) == set(range(40)) and {i for i, r in got.items() if not r.verified} == {7, 8}
    assert got[7].folded_root is None and got[8].folded_root != got[8].root and got[8].leaf == expected(rows)[8][0]


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verify(merkle.build(docs), docs).count() == 0
