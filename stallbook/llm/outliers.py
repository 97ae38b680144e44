"""Adaptive quality filtering that flags documents as outliers within their language and source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.llm.frames import select_aliased, materialize
from stallbook.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from stallbook.llm.text_statistics import text_statistics
from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import discard

# Each feature is a rate transformed to be roughly normal, plus a scale floor: the spread tolerated in any corpus.
# Document length is excluded because being long does not imply low quality.
_FEATURES = {
    "word_length": ("ln(greatest(word_chars, 1) / greatest(n_words, 1))", 0.04),
    "symbols": ("asin(sqrt(n_symbols / greatest(word_chars, 1)))", 0.025),
    "duplicate_lines": ("asin(sqrt(n_dup_lines / greatest(n_lines, 1)))", 0.2),
    "repetition": ("asin(sqrt(n_repeat_words / greatest(n_words, 1)))", 0.15),
}


def detect_outliers(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    level: float = 0.9999,
    support: float = 0.75,
    min_group: int = 30,
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` fields, ``base_failed``, ``distance`` and ``kept`` per document.

    A document fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeated_percent`` of
    them are repeated. A minimum covariance determinant estimate is fitted on the rest per ``lang`` and ``source``.
    Those documents are kept if their squared Mahalanobis ``distance`` is within the chi-squared quantile at ``level``.
    Sources with fewer than ``min_group`` passing documents in a language share a pooled estimate for that language.

    A null or empty text has no words and fails the base rules; such failures have a null distance. A null language
    or source is treated as a distinct value. Duplicate rows are all counted and returned, and a group of identical
    texts has no outliers. Long texts are not truncated and are scored only on their rates. Empty input produces
    empty output, and other columns are ignored.
    """
    stats = select_aliased(
        docs,
        doc_id="doc_id",
        origin=F.struct("lang", "source"),
        counts=text_statistics("text"),
    )
    stats = materialize(stats.select("doc_id", "origin", F.inline(F.array("counts"))))
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeated_percent * F.col(
        "n_words"
    )
    flagged = stats.withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )

    group_sizes = materialize(
        flagged.groupBy("origin").agg(F.count_if(~F.col("base_failed")).alias("peers"))
    )
    unpooled_origin = F.when(F.col("peers") >= min_group, F.col("origin"))
    features = {name: F.expr(expression) for name, (expression, _) in _FEATURES.items()}
    group_key = F.struct(F.col("origin.lang"), unpooled_origin.alias("origin"))
    feature_rows = skew_join(
        flagged, group_sizes, ["origin"], by=["doc_id"]
    ).withColumns({"group": group_key, **features})
    feature_rows = materialize(feature_rows.drop("origin", "peers"))
    discard(stats, group_sizes)

    estimator = RobustCovariance(
        {name: floor for name, (_, floor) in _FEATURES.items()}, ["doc_id"], support
    )
    scored = estimator.with_distance(
        feature_rows, estimator.fit(feature_rows.where("not base_failed"))
    )
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    is_inlier = F.coalesce(
        distance <= chi_squared_quantile(level, len(_FEATURES)), F.lit(False)
    )
    return scored.select(
        *flagged.drop("origin").columns,
        distance.alias("distance"),
        is_inlier.alias("kept"),
    )
