"""Licence notices in text, found by diagonal voting.

Known notices are templates. Every run of a few words in a document is looked up among the
runs of the templates. Where a document holds a template, the distance between the two places
(the diagonal) is the same for one run after the other, so runs vote for their diagonal.
Words that were added or left out move the later votes to a neighbouring diagonal, and such
neighbours are merged. A span counts if enough of its template's runs are in it.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.common import read_corpus

RUN = 5  # words that are looked up together; a shorter template is one run
COVERAGE = 0.8  # share of a template's runs that a span must have
SLACK = 10  # a template of n words may shift by n / SLACK words
# Letters, digits and everything beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# Names of licences: a text that has one mentions the licence.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

# How texts state their licence, and the notices that licences ask to be kept.
NOTICES = [
    ("mit", "released under the MIT License"),
    ("mit", "licensed under the MIT License"),
    ("apache", "licensed under the Apache License, Version 2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "licensed under the GNU General Public License, version 2"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl", "Mozilla Public License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software."""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer."""),
    ("apache", """you may not use this file except in compliance with the License. You may obtain a copy of the License
        at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied."""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means."""),
]

WORD_COLUMNS = [f"w{i}" for i in range(RUN)]


def lower_words(text: str | Column) -> Column:
    """The words of a text in lower case. A Kelvin sign stays apart from the letter k."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.regexp_extract_all(F.lower(F.replace(text, F.lit("K"), F.lit("°"))), F.lit(WORD), F.lit(0))


def word_runs(rows: DataFrame, words: Column, *keep: str) -> DataFrame:
    """A row for every place in `words`: `place`, and RUN columns with the word there and those
    after it (null beyond the end)."""
    size = F.size("words")
    later = [F.slice("words", i + 1, F.greatest(size - i, F.lit(0))) for i in range(1, RUN)]
    return (rows.select(*keep, words.alias("words"))
            .select(*keep, F.posexplode(F.arrays_zip(F.col("words").alias("w0"), *[
                w.alias(name) for name, w in zip(WORD_COLUMNS[1:], later)])).alias("place", "run"))
            .select(*keep, "place", "run.*"))


def run_hash(length: int) -> Column:
    return F.xxhash64(F.lit(length), *WORD_COLUMNS[:length])


def template_runs(spark: SparkSession, templates: list[tuple[str, str]]) -> tuple[DataFrame, list[int]]:
    """The runs of all templates, a row each, and the numbers of words that runs have.

    Beside its hash and words, each row has the template's number, the run's `at` there, and
    how many `runs` and `words` the template has."""
    sizes = [len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text)) for _, text in templates]
    rows = spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(number).alias("template"), F.lit(text).alias("text"), F.lit(size).alias("size"),
                 F.lit(min(RUN, size)).alias("length")) for number, ((_, text), size) in enumerate(zip(templates, sizes))])).alias("t"))
    runs = word_runs(rows.select("t.*"), lower_words("text"), "template", "size", "length")
    lengths = sorted({min(RUN, size) for size in sizes})
    key = reduce(lambda other, n: F.when(F.col("length") == n, run_hash(n)).otherwise(other), lengths, F.lit(None).cast("long"))
    known = [F.when(F.col("length") > i, F.col(w)).alias(f"t{i}") for i, w in enumerate(WORD_COLUMNS)]
    return runs.where(F.col("place") <= F.col("size") - F.col("length")).select(
        key.alias("hash"), *known, "template", F.col("place").alias("at"), "size", "length"), lengths


def license_spans(docs: DataFrame, templates: list[tuple[str, str]]) -> DataFrame:
    """The places of `templates` (label and text) in documents.

    Returns a row per span: `doc_id`, `text_key` (a hash of the text, which tells apart rows
    that share a doc_id), `template` (its number), `first_word`, `last_word` and `coverage`,
    the share of the template's runs found. Templates of fewer than SLACK words must stand
    there word for word. Rows that repeat both id and text give their spans once.

    The templates' runs are sent to all tasks; they are as many as the words of `templates`.
    Documents are not shuffled, only their runs that a template has."""
    index, lengths = template_runs(docs.sparkSession, templates)
    runs = word_runs(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), lower_words("text"), "doc_id", "text_key")
    runs = runs.select("*", F.explode(F.array(*map(run_hash, lengths))).alias("hash"))
    same_words = [F.col(f"t{i}").isNull() | (F.col(f"t{i}") == F.col(w)) for i, w in enumerate(WORD_COLUMNS)]
    hits = runs.join(F.broadcast(index), "hash").where(reduce(Column.__and__, same_words))

    template = ["doc_id", "text_key", "template"]
    diagonal = F.col("place") - F.col("at")
    votes = hits.groupBy(*template, "size", "length", diagonal.alias("diagonal")).agg(
        F.collect_set("at").alias("found"), F.min("place").alias("first_word"),
        F.max(F.col("place") + F.col("length") - 1).alias("last_word"))
    in_order = Window.partitionBy(*template).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.floor(F.col("size") / SLACK)
    spans = (votes.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("long"))
             .withColumn("span", F.sum("starts").over(in_order))
             .groupBy(*template, "size", "length", "span")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"),
                  F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")))
    return (spans.withColumn("coverage", F.col("found") / (F.col("size") - F.col("length") + 1))
            .where(F.col("coverage") >= F.when(F.col("size") < SLACK, 1.0).otherwise(COVERAGE))
            .select(*template, "first_word", "last_word", "coverage"))


def licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """The licences that each document mentions or grants, a row per input row.

    Returns `doc_id`; `n_words`; `n_base`, in how many places one of `phrases` stands, with
    the smallest and largest `first_word` and `last_word` among their starts (null if none);
    `base_labels`, the labels of these phrases; `labels`, those of notices too (both sorted,
    comma-joined, empty if none); and `score`, 0 to 1: how much of a template was found,
    where longer templates weigh more. Null and empty texts have no words. Other input columns
    are ignored."""
    templates = [*phrases, *notices]
    label = F.element_at(F.array(*[F.lit(name) for name, _ in templates]), F.col("template") + 1)
    base = F.col("template") < len(phrases)
    weight = 1 - 1 / (F.col("last_word") - F.col("first_word") + 1)
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = license_spans(docs, templates).groupBy(F.col("doc_id").alias("of"), F.col("text_key").alias("of_key")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, label))).alias("base_labels"), joined(F.collect_set(label)).alias("labels"),
        F.max(F.col("coverage") * weight).alias("score"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("of_key")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that all documents mention or grant."""
    return licenses(read_corpus(spark, folder, "documents"))
