"""Bounded-memory estimates for monitoring at scale: quantiles, distinct counts and
heavy hitters. Each is mergeable across tasks, so the work is one partial
aggregate per task and one small merge."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.columns import utc_day

# Python tasks run the functions below; ship them by value so that executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def daily_quantiles(df: DataFrame, value: str, qs: Sequence[float], names: Sequence[str],
                    out_type: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day, approximate quantiles of `value` (Greenwald-Khanna summaries;
    rank error at most n / accuracy). Each reported value is one of the inputs."""
    q = F.percentile_approx(value, list(qs), accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(utc_day("ts").alias("day")).agg(q.alias("__q"))
    return out.select("day", *[F.col("__q")[i].cast(out_type).alias(n) for i, n in enumerate(names)])


def daily_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Per key and UTC day, the HyperLogLog++ estimate of distinct non-null `value`s."""
    return (df.filter(F.col(value).isNotNull())
            .groupBy(*keys, utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct(value, rsd).cast("double").alias(name)))


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all and drop
    the non-positive ones (the mergeable form of the Misra-Gries summary)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, item: str, support: float = 0.01, counters: int = 2000, parts: int = 64) -> DataFrame:
    """Items holding at least `support` of all rows, with estimated counts, in one pass.

    Each task folds its rows into a Misra-Gries summary of `counters` counters, so
    memory stays bounded whatever the number of distinct items; summaries are
    merged by summing (undercount at most N / (counters + 1) overall). An item is
    reported when its estimate reaches support * N minus that error, which finds
    every item above the support and none below half of it when
    counters >= 2 / support.

    Summaries are merged in `parts` parts. Each task tells every part how many rows it
    read, so that each knows N without a second pass."""
    schema = f"{item} {df.schema[item].dataType.simpleString()}, __c long, __rows long, __part int"

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc, rows = pd.Series(dtype="int64"), 0
        for b in batches:
            vc = b[item].value_counts(dropna=False)
            acc = _misra_gries(acc.add(vc, fill_value=0).astype("int64"), counters)
            rows += len(b)
        yield pd.DataFrame({item: acc.index.values, "__c": acc.values.astype("int64"), "__rows": 0, "__part": None})
        yield pd.DataFrame({item: None, "__c": 0, "__rows": rows, "__part": range(parts)})

    part = F.coalesce("__part", F.pmod(F.xxhash64(item), F.lit(parts)).cast("int"))
    merged = (df.select(item).mapInPandas(summarize, schema).groupBy(part.alias("__part"), item)
              .agg(F.sum("__c").alias("__c"), F.sum("__rows").alias("__rows"))
              .withColumn("__n", F.sum("__rows").over(Window.partitionBy("__part"))))
    err = F.col("__n") / F.lit(counters + 1)
    return (merged.filter((F.col("__c") > 0) & (F.col("__c") >= F.lit(support) * F.col("__n") - err))
            .select(item, (F.col("__c") + err / 2).cast("double").alias("plays")))
