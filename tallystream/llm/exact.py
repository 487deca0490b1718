"""Exact duplicates: documents with the same text but for white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import SPACES, join_by_digest, keep_row, read_corpus, saved

# A group's best row as one number, larger is better, which Spark can keep in a hash
# aggregate: the text's length times 2^65, plus 2^63 - doc_id (0 for a null doc_id).
RANK = f"""cast(length as decimal(10,0)) * {1 << 65}BD
    + coalesce({1 << 63}BD - cast(doc_id as decimal(19,0)), 0BD)"""
RANKED_ID = f"""cast(case when best % {1 << 65}BD > 0 then {1 << 63}BD - best % {1 << 65}BD end as long)"""


def bare_text(text: str | Column) -> Column:
    """A text without its white space; a null is an empty text."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), f"{SPACES}+", "")


def best_rows(rows: DataFrame) -> DataFrame:
    """The row that stays and the number of rows for each text under its hash."""
    groups = rows.withColumn("rank", F.expr(RANK)).groupBy("content_hash", "bare").agg(
        F.max("rank").alias("best"), F.count("*").alias("group_size"))
    return groups.select("content_hash", "bare", "group_size", F.expr(RANKED_ID).alias("keep_id"))


def exact_duplicates(docs: DataFrame, hash_digits: int = 32) -> DataFrame:
    """Mark which row of each group of equal texts stays.

    Returns a row per input row: `doc_id`, `keep_id`, `group_size`, `kept`,
    `text_sha256`. Of equal texts the longest original stays, then the smallest doc_id.
    A null text is an empty text; a null doc_id loses every tie. Rows that repeat both
    doc_id and text count as separate rows of a group and are all marked kept if their
    id is. Other input columns are ignored.

    Rows are grouped by a content hash (`hash_digits` hexadecimal digits of SHA-256, 128 bits)
    and, within it, by the text itself. Copies collapse before the shuffle, so a group of any
    size is a row per task there. Rows find their group by the hash alone; only where
    different texts share a hash do they find it by the text."""
    rows = docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"), bare_text("text").alias("bare"))
    rows = rows.withColumn("text_sha256", F.sha2("bare", 256))
    rows = rows.withColumn("content_hash", F.substring("text_sha256", 1, hash_digits))
    groups = saved(best_rows(rows).drop("bare"))
    shared = groups.groupBy("content_hash").agg(F.count("*").alias("texts")).where("texts > 1").select("content_hash")
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    if shared.isEmpty():
        return join_by_digest(rows.select("doc_id", "text_sha256", "content_hash"), groups, "content_hash").select(columns)
    alone = join_by_digest(rows.select("doc_id", "text_sha256", "content_hash"),
                           groups.join(shared, "content_hash", "left_anti"), "content_hash", "inner")
    colliding = rows.join(shared, "content_hash", "left_semi")
    return alone.select(columns).unionByName(colliding.join(best_rows(colliding), ["content_hash", "bare"]).select(columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, as `exact_duplicates`
    chooses it; of rows that repeat its doc_id, the longest."""
    keep = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("keep_id"),
                                                       F.col("text_sha256").alias("keep_sha")).distinct()
    rows = keep_row(docs, "doc_id").withColumn("text_sha256", F.sha2(bare_text("row.text"), 256))
    kept = rows.join(keep, (F.col("text_sha256") == F.col("keep_sha")) & F.col("doc_id").eqNullSafe(F.col("keep_id")),
                     "left_semi")
    return kept.groupBy("text_sha256", "doc_id").agg(
        F.max_by("row", F.length("row.text")).alias("row")).select("row.*")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays in its group of equal texts."""
    return exact_duplicates(read_corpus(spark, folder, "documents"))
