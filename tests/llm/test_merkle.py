"""Merkle manifests against trees built whole, and proofs that fail after a change."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tallystream.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def whole_tree(leaves):
    """The top digest, and each leaf's siblings to the left and right, level by level."""
    paths, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, place in enumerate(at):
            run = place - place % 3
            paths[i].append(("".join(leaves[run:place]), "".join(leaves[place + 1:run + 3])))
            at[i] = place // 3
        leaves = [digest(*leaves[i:i + 3]) for i in range(0, len(leaves), 3)]
    return leaves[0], paths


def expected(rows):
    """Every row's proof from trees that are built in one piece."""
    sources = sorted({r[0] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted([r for r in rows if r[0] == s], key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for s in sources}
    tops = {s: whole_tree([r[2] for r in members[s]]) for s in sources}
    root, above = whole_tree([tops[s][0] for s in sources])
    return [(*row, tops[s][0], root, tuple(path + over)) for s, over in zip(sources, above) for row, path in zip(members[s], tops[s][1])]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs_match_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3 ** levels)
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 28, "z": 100}
    rows = [(s, i * 7 % 101, digest(str(s), str(i))) for s, n in sizes.items() for i in range(n)]
    rows += [("a", None, digest("x")), ("b", 1, digest("y")), rows[-1], rows[-1]]
    found = merkle.manifest(spark.createDataFrame(rows, "source string, doc_id long, leaf string"))
    got = [(*tuple(r)[:5], tuple(map(tuple, r.proof))) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_missing_nodes_are_all_that_is_missing():
    for size in (1, 2, 3, 10, 27, 40):
        leaves = [digest(str(i)) for i in range(size)]
        root, paths = whole_tree(leaves)
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append(merkle.parents(levels[-1]))
        for first in range(size):
            for last in range(first, size):
                given = {node: levels[node[0]][node[1]] for node in merkle.missing_nodes(first, last, size)}
                steps, top = merkle.expand_proofs(first, leaves[first:last + 1], size, given)
                assert top == root
                for leaf in range(first, last + 1):
                    assert [s[leaf // 3 ** i - first // 3 ** i] for i, s in enumerate(steps)] == paths[leaf]


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = [(i, f"s{i % 3}", t) for i, t in enumerate(["a\nb", "ab", None, "", "-", "a" * 100_000, "1:a"])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.withColumn("leaf", merkle.leaf_digest("doc_id", "source", "text")).withColumn(
        "changed", merkle.leaf_digest("doc_id", "source", F.translate("text", "\n", "")))
    found = merkle.manifest(leaves).select("doc_id", "leaf", (merkle.folded("leaf", "proof") == F.col("root")).alias("same"),
                                           (merkle.folded("changed", "proof") == F.col("root")).alias("still")).collect()
    assert all(r.same and r.still == (r.doc_id != 0) for r in found)
    assert {r.doc_id: r.leaf for r in found}[2] == digest("1:22:s2-")
    assert merkle.manifest(leaves.limit(0)).collect() == []
