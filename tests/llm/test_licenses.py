"""Licence scans against a plain search, and notices with changes. All texts are made up for the tests."""

import random
import re

import pytest

from tallystream.llm import licenses

NOTICE = "this notice grants you the right to copy keep change and pass on all that is in this box for free".split()
DOCS = "doc_id long, text string, score string, label string"


def plain_search(text):
    capitals = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(capitals))
    places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({s for _, s in places})))


def test_phrases_are_found_where_a_plain_search_finds_them(spark):
    rng = random.Random(1)
    parts = ["MIT", "mit", "License", "licenİse", "general", "PUBLIC", "apache", "K", "é", "x", "a-b", "\n", "_"]
    texts = [rng.choice([" ", "-", ", "]).join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)]
    texts += [None, "", " \t", "MIT License " * 3000, "MITlicense", "general public license"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "Apache License", None, None)] * 2
    found = licenses.licenses(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted([tuple(r)[:6] for r in found], key=str) == sorted([(i, *plain_search(t)) for i, t, _, _ in rows], key=str)
    assert all((r.score > 0) == bool(r.labels) and r.score <= 1 for r in found)


@pytest.mark.parametrize("change, found", [
    (lambda words: words, 1),
    (lambda words: [*words[:9], "also", *words[9:]], 0),  # fewer than 80 of 100 runs are left
    (lambda words: [*words[:2], "really", *words[2:]], 1),
    (lambda words: words[1:], 1),
    (lambda words: words[::-1], 0),
    (lambda words: [*words, "between", *words], 2),
])
def test_notices_are_found_with_small_changes(spark, change, found):
    text = " ".join(["before", "it", *change(NOTICE), "after"])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = licenses.license_spans(docs, [("box", " ".join(NOTICE))]).collect()
    assert len(spans) == found
    assert all(s.coverage >= licenses.COVERAGE and text.split()[s.last_word] == "free" for s in spans)


def test_no_documents(spark):
    assert licenses.licenses(spark.createDataFrame([], DOCS)).collect() == []
