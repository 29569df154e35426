"""Summarize a batch's keys as a few ranges, for data skipping when scanning a large table.

A single min/max range is not enough: one old id would extend it over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

# Every scanned row is tested against all ranges, so the closest ones are merged to fit this limit.
_MAX_RANGES = 8
# Numbers within about one percent of each other share a band, so there are at most 8,200 bands.
_BAND_SQL_TEMPLATE = "bigint(64 * log2(abs(double({0})) + 1) * sign({0}))"


def build_band_sql(df: DataFrame, key: str) -> str:
    """Return SQL for the ``band`` of column `key`. Non-integer keys all share one band."""
    is_integer = dict(df.dtypes)[key] in ("int", "bigint")
    return f"{_BAND_SQL_TEMPLATE.format(key) if is_integer else 0} AS band"


def band_aggregates(key: str) -> list[Column]:
    """Return the per-band min, max and count aggregates that `KeyRanges` needs."""
    return [
        F.min(key).alias("least"),
        F.max(key).alias("greatest"),
        F.count(key).alias("keys"),
    ]


@dataclass(frozen=True)
class KeyRanges:
    """Ranges covering all `count` non-null keys, each occurring at most `most_copies` times."""

    ranges: list[tuple]
    count: int
    most_copies: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyRanges:
        """Compute the ranges of column `key` in a single pass over that column."""
        bands = df.groupBy(expr(build_band_sql(df, key))).agg(*band_aggregates(key))
        return cls.from_bands(bands.collect())

    @classmethod
    def from_bands(cls, bands: Iterable[Row]) -> KeyRanges:
        bands = sorted(
            (band for band in bands if band.keys), key=lambda band: band.least
        )
        gaps = {i: bands[i].least - bands[i - 1].greatest for i in range(1, len(bands))}
        indices_by_gap = sorted(gaps, key=gaps.get, reverse=True)
        split_points = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bands)})
        ranges = [
            (bands[start].least, bands[end - 1].greatest)
            for start, end in pairwise(split_points)
        ]
        key_counts = [band.keys for band in bands]
        return cls(ranges, sum(key_counts), max(key_counts, default=0))

    def hold(self, key: str) -> Column:
        """Return a pushdown predicate that tests whether column `key` is in any of the ranges."""
        return reduce(
            or_, (col(key).between(*bounds) for bounds in self.ranges), lit(False)
        )
