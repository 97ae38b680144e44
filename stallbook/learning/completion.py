"""Forecast the number of days to complete a new order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook import defaults
from stallbook.model import DONE
from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import stage, stage_and_measure
from stallbook.warehouse.star import Star

# Shrinkage strength per factor, coarsest first: the order count at which an effect is shrunk by half.
_EFFECT_SHRINKAGE = {"product_type": 2, "craftsman_id": 2, "product_id": 10}


def completion_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = defaults.COMPLETION_CUTOFF
) -> DataFrame:
    """Return predicted and actual days to completion for each order created on or after the cutoff.

    Log duration is modelled as a sum of category, craftsman and product effects, fitted sequentially on the
    residuals of orders completed before the cutoff. Effects are shrunk towards zero, so predictions for a new
    craftsman or product fall back on the remaining factors.
    """
    columns = (
        "order_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        "days",
        *_EFFECT_SHRINKAGE,
    )
    orders = Star.read(spark, data_dir).dated().shared_orders(*columns)
    has_valid_duration = (F.col("order_status") == DONE) & (F.col("days") >= 0)
    orders = orders.withColumn("actual_days", F.when(has_valid_duration, F.col("days")))

    completed = orders.where(
        F.isnotnull("actual_days") & (F.col("order_completion_date") < cutoff)
    )
    group_totals, metrics = stage_and_measure(
        completed.groupBy(*_EFFECT_SHRINKAGE).agg(
            F.count("*").alias("orders"),
            F.sum(F.log1p("actual_days")).alias("log_days"),
        ),
        mean=F.sum("log_days") / F.sum("orders"),
    )
    new_orders = orders.where(F.col("order_created_date") >= cutoff)
    fitted, predicted = (
        df.withColumn("estimate", F.lit(metrics["mean"] or 0.0))
        for df in (group_totals, new_orders)
    )
    for factor, shrinkage in _EFFECT_SHRINKAGE.items():
        residual_sum = F.sum(F.col("log_days") - F.col("orders") * F.col("estimate"))
        effects = stage(
            fitted.groupBy(factor).agg(
                (residual_sum / (F.sum("orders") + shrinkage)).alias("effect")
            )
        )
        fitted = _add_effect(
            skew_join(
                fitted,
                effects,
                [factor],
                "left",
                by=list(_EFFECT_SHRINKAGE),
                keys_like=group_totals,
            )
        )
        predicted = _add_effect(
            skew_join(
                predicted,
                effects,
                [factor],
                "left",
                by=["order_id"],
                keys_like=new_orders,
            )
        )
    days = F.round(F.greatest(F.expm1("estimate"), F.lit(0.0)), 3)
    return predicted.select("order_id", "actual_days", days.alias("predicted_days"))


def _add_effect(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "estimate", F.col("estimate") + F.coalesce("effect", F.lit(0.0))
    ).drop("effect")
