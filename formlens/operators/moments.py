"""Mergeable count, mean and variance, so one per-fold aggregation can be reused for every training set."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, Row
from pyspark.sql.functions import avg, count, var_pop


def moment_aggregates(value_col: str) -> list[Column]:
    """Return the count, mean and variance aggregate expressions that ``Moments.of`` expects."""
    return [
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        var_pop(value_col).alias("variance"),
    ]


@dataclass(frozen=True)
class Moments:
    n: int = 0
    mean: float = 0.0
    variance: float = 0.0

    @classmethod
    def of(cls, row: Row) -> Moments:
        return cls(row.n, row.mean or 0.0, row.variance or 0.0)

    @property
    def deviation(self) -> float:
        """The population standard deviation."""
        return math.sqrt(self.variance)

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two samples, using the difference of means to avoid catastrophic cancellation."""
        if not (self.n and other.n):
            return self if self.n else other
        n = self.n + other.n
        weight = other.n / n
        delta = other.mean - self.mean
        within_variance = (1 - weight) * self.variance + weight * other.variance
        return Moments(
            n,
            self.mean + weight * delta,
            within_variance + weight * (1 - weight) * delta * delta,
        )
