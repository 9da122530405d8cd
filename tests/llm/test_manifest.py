"""The Merkle manifest against trees built by hand, with nulls, repeats, single leaves and an empty table."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from pitlane.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, node long, left string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = [row[c] for c in manifest.FIELDS]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], arity: int) -> tuple[str, list[list[str]]]:
    """Root of a list of nodes, and each one's siblings from the bottom to the top."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, below = [], []
        for at in range(0, len(nodes), arity):
            run = nodes[at:at + arity]
            for k in range(len(run)):
                for i in under[at + k]:
                    proofs[i] += run[:k] + run[k + 1:]
            parents.append(sha("".join(run)))
            below.append([i for k in range(len(run)) for i in under[at + k]])
        nodes, under = parents, below
    return nodes[0], proofs


def by_hand(rows, arity: int) -> dict[tuple, tuple]:
    groups = {}
    for r in rows:
        groups.setdefault(r["source"], []).append((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[s])], arity) for s in names]
    root, tops = climb([t[0] for t in trees], arity)
    return {(x[1] if x[0] else None, x[2]): (tree[0], root, sha("".join(proof + top)))
            for s, tree, top in zip(names, trees, tops) for x, proof in zip(sorted(groups[s]), tree[1])}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [None, "", "one\ntwo", "ünï", "long " * 20_000]
    rows = [(i, rng.choice(texts) if i % 3 else f"text\n{i}", rng.choice([None, "en"]),
             None if i % 9 == 0 else "hot" if i % 3 else f"s{i % 5}é", rng.choice([None, i]), "x", i, "y") for i in range(95)]
    rows += [(7, "another with this id", "en", "hot", 1, None, None, None), (8, rows[8][1], *rows[8][2:]),
             (None, "no id", None, "hot", 2, "x", 1, "y"), (500, "alone", "fr", "single", 5, "x", 1, "y")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("arity", [2, 3])
def test_roots_and_proofs_equal_trees_built_by_hand(docs, arity):
    built = manifest.build_manifest(docs, arity=arity)
    found = manifest.verify_documents(built, docs).withColumn("proof", manifest.proof_digest()).collect()
    expected = by_hand(docs.collect(), arity)
    assert len(found) == docs.count()
    assert {(r.doc_id, r.leaf): (r.subroot, r.root, r.proof) for r in found if r.doc_id != 8} == {
        k: v for k, v in expected.items() if k[0] != 8}
    assert all(r.verified and r.folded_root == built.root for r in found)


def test_changed_and_missing_documents_fail(docs):
    received = docs.where("doc_id is null or doc_id <> 10").withColumn(
        "text", F.when(F.col("doc_id") % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    failed = {r.doc_id for r in manifest.verify_documents(manifest.build_manifest(docs), received).where("not verified").collect()}
    assert failed == {r.doc_id for r in docs.collect() if r.doc_id == 10 or (
        r.doc_id is not None and r.doc_id % 2 == 0 and "\n" in (r.text or ""))}


def test_one_document_is_its_own_root_and_an_empty_table_has_none(docs):
    one = docs.where("doc_id = 500")
    row = manifest.verify_documents(manifest.build_manifest(one), one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.path == [] and row.verified
    nothing = docs.where("false")
    built = manifest.build_manifest(nothing)
    assert built.root is None and manifest.verify_documents(built, nothing).count() == 0
