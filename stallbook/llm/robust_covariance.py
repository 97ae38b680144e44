"""Minimum covariance determinant (MCD) estimates for many groups at once, using DataFrame expressions.

The estimate is the mean and covariance of the subset of a group whose covariance has the smallest determinant.
It is computed with concentration steps (Rousseeuw and Van Driessen, 1999): select the rows nearest to the current
estimate and refit, which never increases the determinant. Initialization is deterministic, as in Hubert et al. (2012).
A fixed diagonal regularizes the covariance, as in Boudt et al. (2020), since clean texts often have identical values.

Each step takes one pass. Rows are aggregated into narrow distance bins, and the subset consists of the nearest bins
plus a fraction of the next. A group's rows are therefore never sorted or collected, regardless of its size.
"""

from __future__ import annotations

import logging
import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.llm.frames import materialize, materialize_with_metrics
from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import discard

_log = logging.getLogger(__name__)

# Bins per unit of log(1 + squared distance). On that scale a group has at most a few hundred bins.
_NUM_DISTANCE_BINS = 32
_REWEIGHTING_LEVEL = 0.975


def chi_squared_cdf(value: float, dof: int) -> float:
    """Compute the chi-squared CDF using the series expansion of the lower incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    if half_value <= 0:
        return 0.0
    terms = range(int(2 * half_value) + 100)
    return math.fsum(
        math.exp(
            (shape + n) * math.log(half_value) - half_value - math.lgamma(shape + n + 1)
        )
        for n in terms
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Compute the inverse of ``chi_squared_cdf`` to six decimal places."""
    return (
        bisect_left(
            range(10**9),
            probability,
            key=lambda value: chi_squared_cdf(value / 1e6, dof),
        )
        / 1e6
    )


@dataclass(frozen=True)
class RobustCovariance:
    """Estimates a robust mean and covariance for each value of the non-null ``group`` column.

    Attributes:
        floors: Maps each feature column to a positive standard deviation, whose square is added to its variance.
        spread_by: Columns that distinguish rows within a group, used to split skewed groups across tasks.
        support: The fraction of each group in the subset. Up to the remaining fraction may be outliers.
        tolerance: Iteration stops when no group's log determinant decreases by more than this, or after ``max_steps``.
    """

    floors: Mapping[str, float]
    spread_by: Sequence[str]
    support: float = 0.75
    tolerance: float = 0.01
    max_steps: int = 30

    def fit(self, df: DataFrame) -> DataFrame:
        """Return each group's reweighted estimate: means ``m<i>``, Cholesky factor ``l<i>_<j>``, and ``log_det``."""
        subset_size = F.ceil(self.support * F.col("total"))
        estimates = materialize(self._starts(df))
        for _ in range(self.max_steps):
            next_estimates = self._estimate(
                self._innermost(self._shells(df, estimates), subset_size), self.support
            )
            next_estimates, metrics = materialize_with_metrics(
                next_estimates, gain=F.max(F.col("previous") - F.col("log_det"))
            )
            discard(estimates)
            estimates = next_estimates
            if (metrics["gain"] or 0) <= self.tolerance:
                break
        else:
            _log.warning(
                "the determinant was still falling after %d steps", self.max_steps
            )

        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.round("log_det", 9), "start")
        )
        best_estimates = materialize(
            estimates.withColumn("place", rank).where("place = 1").drop("place")
        )
        cutoff = chi_squared_quantile(_REWEIGHTING_LEVEL, len(self.floors))
        inlier_bins = self._shells(df, best_estimates, within=cutoff).withColumn(
            "share", F.lit(1.0)
        )
        reweighted = materialize(
            self._estimate(inlier_bins, _REWEIGHTING_LEVEL).drop("start", "previous")
        )
        discard(estimates, best_estimates)
        return reweighted

    def with_distance(self, df: DataFrame, estimates: DataFrame) -> DataFrame:
        """Join each row to its group's estimate and add the squared Mahalanobis distance as ``distance``."""
        df = skew_join(df, estimates, ["group"], "left", by=self.spread_by)
        for i, feature in enumerate(self.floors):
            substitution_terms = "".join(f" - l{i}_{j} * z{j}" for j in range(i))
            df = df.selectExpr(
                "*", f"({feature} - m{i}{substitution_terms}) / l{i}_{i} as z{i}"
            )
        whitened_columns = [f"z{i}" for i in range(len(self.floors))]
        return df.withColumn(
            "distance", F.expr(" + ".join(f"{z} * {z}" for z in whitened_columns))
        ).drop(*whitened_columns)

    @property
    def _pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(len(self.floors)) for j in range(i + 1)]

    def _starts(self, df: DataFrame) -> DataFrame:
        """Build two initial estimates per group: empirical mean and covariance, and medians with diagonal floors."""
        group_moments = self._moments(
            df.selectExpr("*", "0 as start", "0d as log_det", "0 as shell")
        )
        empirical_estimates = self._estimate(
            group_moments.withColumn("share", F.lit(1.0)), 1.0
        )

        # Approximate medians with histograms (bin width = floor / 10), which are mergeable and order-independent.
        bin_widths = F.lit([floor / 10 for floor in self.floors.values()])
        values = df.select(
            "group", F.posexplode(F.array(*self.floors)).alias("feature", "value")
        )
        binned = (
            F.round(F.col("value") / bin_widths[F.col("feature")])
            * bin_widths[F.col("feature")]
        )
        bins = values.groupBy("group", "feature", binned.alias("value")).count()
        feature_window = Window.partitionBy("group", "feature")
        is_upper_half = 2 * F.sum("count").over(
            feature_window.orderBy("value")
        ) >= F.sum("count").over(feature_window)
        median_exprs = (
            F.expr(f"min(value) filter (where feature = {i}) as m{i}")
            for i in range(len(self.floors))
        )
        medians = (
            bins.withColumn("is_upper", is_upper_half)
            .where("is_upper")
            .groupBy("group")
            .agg(*median_exprs)
        )
        floors = list(self.floors.values())
        diagonal = {
            f"l{i}_{j}": F.lit(float(floors[i] if i == j else 0))
            for i, j in self._pairs
        }
        initial_estimates = empirical_estimates.unionByName(
            medians.withColumns({"start": F.lit(1), **diagonal}),
            allowMissingColumns=True,
        )
        return initial_estimates.withColumn("log_det", F.lit(math.inf))

    def _shells(
        self, df: DataFrame, estimates: DataFrame, within: float = math.inf
    ) -> DataFrame:
        inliers = self.with_distance(df, estimates).where(F.col("distance") <= within)
        return self._moments(
            inliers.withColumn(
                "shell", F.floor(_NUM_DISTANCE_BINS * F.log1p("distance"))
            )
        )

    def _moments(self, df: DataFrame) -> DataFrame:
        features = list(self.floors)
        sums = (f"sum({feature}) as s{i}" for i, feature in enumerate(features))
        products = (
            f"sum({features[i]} * {features[j]}) as s{i}_{j}" for i, j in self._pairs
        )
        bins = df.groupBy("group", "start", "shell")
        return bins.agg(
            *map(
                F.expr, ["count(*) as n", "max(log_det) as previous", *sums, *products]
            )
        )

    def _innermost(self, bins: DataFrame, subset_size: Column) -> DataFrame:
        """Select the bins holding the nearest ``subset_size`` rows, with each bin's included fraction as ``share``."""
        fit_window = Window.partitionBy("group", "start")
        preceding_count = F.sum("n").over(fit_window.orderBy("shell")) - F.col("n")
        with_counts = bins.withColumns(
            {"total": F.sum("n").over(fit_window), "inside": preceding_count}
        )
        fraction = F.least((subset_size - F.col("inside")) / F.col("n"), F.lit(1.0))
        return with_counts.withColumn("share", fraction).where("share > 0")

    def _estimate(self, bins: DataFrame, coverage: float) -> DataFrame:
        """Estimate the mean and Cholesky factor from bins holding the central ``coverage`` of a normal distribution."""
        dof = len(self.floors)
        floors = list(self.floors.values())
        consistency_factor = coverage / chi_squared_cdf(
            chi_squared_quantile(coverage, dof), dof + 2
        )
        means = (f"sum(share * s{i}) / sum(share * n) as m{i}" for i in range(dof))
        second_moments = (
            f"sum(share * s{i}_{j}) / sum(share * n) as e{i}_{j}"
            for i, j in self._pairs
        )
        estimates = bins.groupBy("group", "start").agg(
            *map(F.expr, ["max(previous) as previous", *means, *second_moments])
        )
        cholesky_exprs = []
        for i, j in self._pairs:
            residual = f"{consistency_factor}d * (e{i}_{j} - m{i} * m{j})" + "".join(
                f" - l{i}_{k} * l{j}_{k}" for k in range(j)
            )
            entry = (
                f"sqrt({residual} + {floors[i] ** 2}d)"
                if i == j
                else f"({residual}) / l{j}_{j}"
            )
            cholesky_exprs.append(f"{entry} as l{i}_{j}")
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(dof))
        estimates = estimates.selectExpr("*", *cholesky_exprs, f"{log_det} as log_det")
        return estimates.drop(*(f"e{i}_{j}" for i, j in self._pairs))
