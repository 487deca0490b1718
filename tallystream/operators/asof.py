"""As-of join: attach to each fact the changelog value current at the fact's time.

For each fact row, the change with the same key and the greatest
(ts, partition, offset) whose ts is at or before the fact's ts is taken; a change
at the same instant as the fact counts as earlier. A delete (null value) is a
change too, so the fact then gets null; a later change never rewrites an earlier
fact.

Plan: facts and changes are unioned and scanned with one window per
(key, time bucket), carrying the last change forward; the value current at the
start of a bucket comes from a small table of per-bucket last changes. One key
with very many facts is thus spread over many tasks (one per bucket), and no fact
is ever paired with more than the one change it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, bucket_seconds: int):
    unit = bucket_seconds * 1_000_000
    micros = F.unix_micros(F.col(ts))
    return (micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)


def asof_join(facts: DataFrame, changes: DataFrame, fact_key: str, change_key: str, value: str,
              out: str, bucket_seconds: int = 3600,
              change_order: Sequence[str] = ("ts", "partition", "offset")) -> DataFrame:
    """Left as-of join of `facts` (with column `ts`) to `changes` (with `ts` and
    the value column `value`, null for deletes). Adds column `out`."""
    order = list(change_order)
    fact_cols = facts.columns
    # A non-null wrapper so that a delete is carried forward, not skipped.
    # Facts without a key stay in the scan, by hour, and find no change.
    ch = changes.filter(F.col(change_key).isNotNull()).select(F.col(change_key).alias("__k"), F.col(order[0]).alias("__ts"),
                        *[F.col(c).alias(f"__o{i}") for i, c in enumerate(order[1:])],
                        F.struct(F.col(value).alias("v")).alias("__w"))
    ch = ch.withColumn("__b", _bucket("__ts", bucket_seconds))
    fa = facts.select(*[F.col(c) for c in fact_cols], F.col(fact_key).alias("__k"), F.col("ts").alias("__ts"))
    fa = fa.withColumn("__b", _bucket("__ts", bucket_seconds))

    # Value at the start of each bucket holding facts: the last change of any
    # earlier bucket of the key.
    pos = F.struct("__ts", *[f"__o{i}" for i in range(len(order) - 1)])
    bucket_last = ch.groupBy("__k", "__b").agg(F.max_by("__w", pos).alias("__w")).withColumn("__kind", F.lit(1))
    needed = fa.select("__k", "__b").distinct().withColumn("__w", F.lit(None).cast(ch.schema["__w"].dataType)).withColumn("__kind", F.lit(0))
    wk = Window.partitionBy("__k").orderBy("__b", "__kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (needed.unionByName(bucket_last)
             .withColumn("__carry", F.last("__w", ignorenulls=True).over(wk))
             .filter(F.col("__kind") == 0).select("__k", "__b", "__carry"))

    # Inside a bucket: changes first on equal ts, then carried forward to the facts.
    rows = (ch.withColumn("__kind", F.lit(0))
            .unionByName(fa.withColumn("__kind", F.lit(1)), allowMissingColumns=True))
    wb = (Window.partitionBy("__k", "__b")
          .orderBy("__ts", "__kind", *[f"__o{i}" for i in range(len(order) - 1)])
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = (rows.withColumn("__in", F.last("__w", ignorenulls=True).over(wb))
               .filter(F.col("__kind") == 1))
    joined = scanned.join(carry, on=["__k", "__b"], how="left")
    return joined.select(*[F.col(c) for c in fact_cols],
                         F.coalesce(F.col("__in"), F.col("__carry")).getField("v").alias(out))
