"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

import pytest

from tallystream.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def all_pairs(words):
    counts = {w: n for w, n in Counter(words).items() if n >= 3 and len(w or "") >= 5}
    found, forms = {w: [v for v in counts if near(w, v)] for w in counts}, {}
    for w, others in found.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            forms[w] = best
    rows = []
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        rows.append((w, forms.get(w), root, counts[w], len(found[w]), counts.get(forms.get(w))))
    return rows


@pytest.mark.parametrize("blocks", [(1 << 21, 1 << 15), (8, 4)])  # a filter in one pass, and in many
def test_variants_match_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "BROADCAST_BLOCKS", blocks[0])
    monkeypatch.setattr(spelling, "CHUNK_BLOCKS", blocks[1])
    rng = random.Random(3)
    words = ["".join(rng.choices("abéÿ", k=rng.randrange(4, 9))) for _ in range(300)]
    words += ["aaaaaa", "aaaaa", "z" * 3000, "z" * 2999, "z" * 1500 + "y" + "z" * 1499]
    seen = [w for w in words for _ in range(rng.choice([1, 3, 3, 7, 20, 50]))] + [None] * 5
    rows = spark.createDataFrame([(w, "x") for w in seen], "word string, n string")
    assert sorted(map(tuple, spelling.spelling_variants(rows).collect())) == sorted(all_pairs(seen))


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Été ABC-d×e Łx 9z"), (2, None), (None, "A")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.document_words(docs).collect()] == [
        (1, "Été"), (1, "abc"), (1, "d×e"), (1, "x"), (1, "z"), (None, "a")]


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
