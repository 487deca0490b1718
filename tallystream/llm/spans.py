"""Spans that text detectors return, and their digests."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


class Span(NamedTuple):
    """A piece of text by code points, end exclusive, and how sure the detector is."""
    kind: str
    start: int
    end: int
    score: float


def as_rows(spans: list[Span]) -> list[dict]:
    return [s._asdict() for s in spans]


class Covered:
    """The places that some spans cover."""

    def __init__(self, spans: Iterable[Span]):
        spans = sorted(spans, key=lambda s: s.start)
        self.starts = [s.start for s in spans]
        self.ends = list(accumulate((s.end for s in spans), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(of_kinds(spans, (kind,))).cast("long")


def joined(spans: str | Column) -> Column:
    """Spans as `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
