"""Effect of price changes on orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.functions.rows import all_not_null
from stallbook.model import FACT, PRODUCT, TOTAL
from stallbook.operators.joins import skew_join
from stallbook.storage.scratch import stage
from stallbook.warehouse.star import read_table

_PRODUCT_KEY_COLUMNS = ("product_name", "product_description")


def price_change_effect(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Compare a product's order count and revenue in the days before and after each price change.

    The warehouse stores a repriced product as a new row, so rows sharing a name and description form one ``article``.
    A price takes effect on its first order date, which counts as "after"; reverting to an earlier price is not a change.
    Single-price products are filtered out first, and orders are keyed by the article's lowest product id instead of its
    long description.
    """
    products = read_table(spark, data_dir, PRODUCT).where(all_not_null(PRODUCT.key))
    is_repriced = (F.min("product_price") < F.max("product_price")).alias("is_repriced")
    articles = products.groupBy(*_PRODUCT_KEY_COLUMNS).agg(
        F.min("product_id").alias("article"), is_repriced
    )
    articles = stage(articles.where("is_repriced").drop("is_repriced"))
    product_prices = skew_join(
        products, articles, _PRODUCT_KEY_COLUMNS, by=["product_id"]
    )
    product_prices = stage(
        product_prices.select("product_id", "article", "product_price")
    )

    orders = read_table(spark, data_dir, FACT).where("order_created_date is not null")
    sales = skew_join(orders, product_prices, ["product_id"], by=["order_id"])
    sales = stage(
        sales.groupBy(
            "article", "product_price", F.col("order_created_date").alias("change_date")
        ).count()
    )

    effective_dates = sales.groupBy("article", "product_price").agg(
        F.min("change_date").alias("change_date")
    )
    previous_price = F.lag("product_price").over(
        Window.partitionBy("article").orderBy("change_date", "product_price")
    )
    price_changes = effective_dates.withColumn("previous_price", previous_price).where(
        "previous_price is not null"
    )

    daily_sales = sales.groupBy("article", "change_date").agg(
        F.sum("count").alias("orders"),
        F.sum(F.col("count") * F.col("product_price")).alias("money"),
    )
    date_window = Window.partitionBy("article").orderBy(F.unix_date("change_date"))
    windows = {
        "before": date_window.rangeBetween(-days, -1),
        "after": date_window.rangeBetween(0, days - 1),
    }
    totals = {
        f"{measure}_{suffix}": F.coalesce(F.sum(measure).over(window), F.lit(0)).cast(
            data_type
        )
        for measure, data_type in (("orders", "bigint"), ("money", TOTAL))
        for suffix, window in windows.items()
    }
    effects = price_changes.join(
        daily_sales.withColumns(totals), ["article", "change_date"]
    ).join(articles, "article")
    return effects.select(
        *_PRODUCT_KEY_COLUMNS, "product_price", "previous_price", "change_date", *totals
    )
