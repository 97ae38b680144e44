"""Predict each customer's churn and spend for the three months after a cutoff.

Both models train on historical customer snapshots whose three-month label windows end by the cutoff. Data on or
after the cutoff never leaks into a model; it appears only in the actual outcome columns.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.functions.dates import months_after
from stallbook.functions.measures import total_amount
from stallbook.storage.scratch import stage
from stallbook.warehouse.star import Star

HORIZON_MONTHS = 3

# The quarter before the cutoff captures current behaviour, and the snapshot a year back captures seasonality.
_TRAINING_MONTHS_BACK = (HORIZON_MONTHS, 12)
_RIDGE_PENALTY = 1e-3
_MAX_TOTAL = 1e23

# Distributed floating-point sums differ in their last bits between runs; rounding keeps results reproducible.
_ROUNDING_DIGITS = 6


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's probability of placing no order in the next three months, with the actual outcome."""
    training, current = _build_snapshots(Star.read(spark, data_dir), cutoff)
    probability = F.round(_fit_churn_probability(training), _ROUNDING_DIGITS)
    return current.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.CUSTOMER_CUTOFF
) -> DataFrame:
    """Return each customer's predicted and actual spend for the next three months, and spend in the previous three.

    The log-scale forecast is the probability of ordering times the expected log spend given an order. This is a
    typical amount that is robust to outlier orders, so summing the forecasts underestimates total revenue.
    """
    training, current = _build_snapshots(Star.read(spark, data_dir), cutoff)
    buyers = training.where("not churned")
    if buyers.isEmpty():
        log_spend = _clipped_log1p(F.col("previous_money"))
    else:
        log_spend = _fit_linear_predictor(
            LinearRegression(regParam=_RIDGE_PENALTY),
            buyers,
            _clipped_log1p(F.col("actual_money")),
        )
    expected_log_spend = (1 - _fit_churn_probability(training)) * F.greatest(
        log_spend, F.lit(0.0)
    )
    predicted = F.round(F.least(F.expm1(expected_log_spend), F.lit(_MAX_TOTAL)), 2)
    return current.select(
        "customer_id",
        "previous_money",
        "actual_money",
        predicted.alias("predicted_money"),
    )


def _build_snapshots(star: Star, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Build customer features and next-quarter labels as of the training dates and as of the cutoff."""
    orders = star.where(
        F.col("order_created_date") < months_after(cutoff, HORIZON_MONTHS)
    )
    orders = orders.orders("customer_id", "order_created_date", "product_price")
    dates = F.array(
        *(_snapshot_dates(cutoff, -months) for months in (0, *_TRAINING_MONTHS_BACK))
    )
    created = F.col("order_created_date")
    price = F.col("product_price")
    before_snapshot = created < F.col("snapshot")
    in_last_quarter = before_snapshot & (created >= F.col("quarter_before"))
    in_last_year = before_snapshot & (created >= F.col("year_before"))
    customers = (
        orders.select("*", F.inline(dates))
        .where(created < F.col("horizon"))
        .groupBy("customer_id", "snapshot")
        .agg(
            F.datediff("snapshot", F.max(F.when(before_snapshot, created))).alias(
                "recency_days"
            ),
            F.datediff("snapshot", F.min(created)).alias("tenure_days"),
            F.count_if(before_snapshot).alias("orders"),
            F.count_if(in_last_year).alias("year_orders"),
            F.count_if(in_last_quarter).alias("quarter_orders"),
            total_amount(F.when(before_snapshot, price)).alias("money"),
            total_amount(F.when(in_last_quarter, price)).alias("previous_money"),
            total_amount(F.when(~before_snapshot, price)).alias("actual_money"),
            F.bool_and(before_snapshot).alias("churned"),
        )
    )
    snapshots = stage(customers.where("orders > 0"))
    return snapshots.where(F.col("snapshot") < cutoff), snapshots.where(
        F.col("snapshot") == cutoff
    )


def _snapshot_dates(cutoff: date, months: int) -> Column:
    """Return a struct of the snapshot date, ``months`` from the cutoff, and its feature and label window bounds."""
    offsets = {
        "year_before": -12,
        "quarter_before": -HORIZON_MONTHS,
        "snapshot": 0,
        "horizon": HORIZON_MONTHS,
    }
    return F.struct(
        *(
            months_after(cutoff, months + offset).alias(name)
            for name, offset in offsets.items()
        )
    )


def _build_features() -> list[Column]:
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    orders = F.col("orders")
    daily_rate = orders / (tenure - recency + 30)
    raw_features = [
        recency,
        tenure,
        orders,
        F.col("year_orders"),
        F.col("quarter_orders"),
        F.col("previous_money"),
        F.col("money") / orders,
        daily_rate * 90,
        daily_rate * recency,
    ]
    return [_clipped_log1p(feature) for feature in raw_features]


def _clipped_log1p(value: Column) -> Column:
    return F.log1p(F.greatest(value.cast("double"), F.lit(0.0)))


def _fit_churn_probability(training: DataFrame) -> Column:
    num_churned, num_samples = training.agg(F.count_if("churned"), F.count("*")).first()
    if num_churned in (0, num_samples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        return F.lit((num_churned + 1) / (num_samples + 2))
    log_odds = _fit_linear_predictor(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5),
        training,
        F.col("churned").cast("double"),
    )
    return 1 / (1 + F.exp(-log_odds))


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression, rows: DataFrame, label: Column
) -> Column:
    """Fit a linear model and return its linear predictor as a column, to avoid sending the model to executors."""
    features = _build_features()
    model = estimator.fit(
        rows.select(
            array_to_vector(F.array(*features)).alias("features"), label.alias("label")
        )
    )
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients.toArray(), features, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
