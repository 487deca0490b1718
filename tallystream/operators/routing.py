"""Dead-letter routing: each record goes to exactly one of clean, a decoding dead
letter (payload unreadable) or a business dead letter (a rule rejected it)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.columns import utf8_text

# The key the business rule rejects unless another predicate is given.
DEFAULT_FAILING_KEYS = ("100002",)


def failing_keys(keys: Iterable[str] = DEFAULT_FAILING_KEYS) -> Column:
    """Business rule: the record's UTF-8 key is one of `keys`."""
    return utf8_text("key").isin(list(keys))


def failing_key_suffix(suffix: str) -> Column:
    """Business rule: the record's UTF-8 key ends with `suffix`."""
    return utf8_text("key").endswith(suffix)


def route_amounts(log: DataFrame, failing: Column | None = None, attempts: int = 3) -> DataFrame:
    """Adds route, attempts and error. A record whose value is not exactly 8 bytes
    goes to `decode_dlt`; else one the business predicate fails goes to
    `business_dlt` after `attempts` tries; the rest are `clean`."""
    failing = failing if failing is not None else failing_keys()
    bad_bytes = F.coalesce(F.octet_length("value") != 8, F.lit(True))
    business = F.coalesce(failing, F.lit(False))
    route = F.when(bad_bytes, F.lit("decode_dlt")).when(business, F.lit("business_dlt")).otherwise(F.lit("clean"))
    error = (F.when(bad_bytes, F.lit("value is not an 8-byte double"))
             .when(business, F.lit("rejected by business rule")))
    return (log.withColumn("route", route)
            .withColumn("attempts", F.when(F.col("route") == "business_dlt", F.lit(attempts)).otherwise(F.lit(1)))
            .withColumn("error", error))


def dead_letter(df: DataFrame, failing: Column, attempts: int = 3, error: str = "rejected by business rule") -> DataFrame:
    """Split records by a business rule: adds `route` (`clean` or `dead_letter`),
    `attempts` (how often a failing record is tried; the rule is deterministic, so
    it is evaluated once) and `error`."""
    bad = F.coalesce(failing, F.lit(False))
    return (df.withColumn("route", F.when(bad, F.lit("dead_letter")).otherwise(F.lit("clean")))
            .withColumn("attempts", F.when(bad, F.lit(attempts)).otherwise(F.lit(1)))
            .withColumn("error", F.when(bad, F.lit(error))))
