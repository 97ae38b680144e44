"""Predict product categories from names, descriptions and prices."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.model import PRODUCT, TEXT
from stallbook.operators.joins import union_all
from stallbook.session import run_concurrently
from stallbook.storage.scratch import stage_and_measure
from stallbook.warehouse.star import read_table

_NUM_FOLDS = 4

# Feature hashing bounds the model size regardless of vocabulary size.
_NUM_FEATURES = 2**15
_SMOOTHING = 0.05


def predict_types(products: DataFrame) -> DataFrame:
    """Return an out-of-fold naive Bayes prediction of each product's category.

    ``filled_type`` imputes missing categories. A ``predicted_type`` that differs from the stored category suggests
    a mislabelled product. Products are split into folds, and each fold is scored by a model trained on the others.
    """
    hashed = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(
        products.select("product_id", "product_type", _extract_terms().alias("terms"))
    )
    rows, labelled_folds = _assign_folds(hashed.drop("terms"))
    fold_jobs = [
        partial(_predict_fold, rows, fold, bool(labelled_folds - {fold}))
        for fold in range(_NUM_FOLDS)
    ]
    predicted = union_all(run_concurrently(products.sparkSession, *fold_jobs))
    return predicted.withColumn(
        "filled_type", F.coalesce("product_type", "predicted_type")
    )


def filled_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories of stored products and flag suspect labels; see ``predict_types``."""
    return predict_types(read_table(spark, data_dir, PRODUCT))


def _extract_terms() -> Column:
    """Return the distinct tokens of the name and description, plus a log-scale price bucket.

    Name tokens count twice, so that boilerplate in a long description doesn't outweigh them.
    """

    def tokenize(text: Column) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\b\p{L}[\p{L}\p{M}]+\b"), 0)
        )

    name = F.coalesce("product_name", F.lit(""))
    price_bucket = F.concat_ws(":", F.lit("price"), F.floor(F.log2("product_price")))
    return F.concat(
        tokenize(name),
        tokenize(F.concat_ws(" ", name, "product_description")),
        F.array(price_bucket),
    )


def _assign_folds(products: DataFrame) -> tuple[DataFrame, set[int]]:
    """Return the products with a ``fold`` column, and the labelled folds (at least two, given two labelled rows)."""
    is_labelled = F.isnotnull("product_type")
    rows, metrics = stage_and_measure(
        products.withColumn(
            "fold", F.pmod(F.xxhash64("product_id"), F.lit(_NUM_FOLDS))
        ),
        folds=F.collect_set(F.when(is_labelled, F.col("fold"))),
        labels=F.count_if(is_labelled),
        first=F.min(F.when(is_labelled, F.col("product_id"))),
    )
    labelled_folds = set(metrics["folds"])
    if len(labelled_folds) == 1 and metrics["labels"] > 1:
        next_fold = (min(labelled_folds) + 1) % _NUM_FOLDS
        rows = rows.withColumn(
            "fold",
            F.when(F.col("product_id") == metrics["first"], next_fold).otherwise(
                F.col("fold")
            ),
        )
        labelled_folds.add(next_fold)
    return rows, labelled_folds


def _predict_fold(rows: DataFrame, fold: int, can_learn: bool) -> DataFrame:
    held_out = rows.where(F.col("fold") == fold)
    label = F.lit(None).cast(TEXT)
    if can_learn:
        indexer = StringIndexer(
            inputCol="product_type", outputCol="label", stringOrderType="alphabetAsc"
        )
        training = rows.where((F.col("fold") != fold) & F.isnotnull("product_type"))
        indexer_model, model = (
            Pipeline(stages=[indexer, NaiveBayes(smoothing=_SMOOTHING)])
            .fit(training)
            .stages
        )
        held_out = model.transform(held_out)
        label = F.lit(indexer_model.labels)[F.col("prediction").cast("int")]
    return held_out.select("product_id", "product_type", label.alias("predicted_type"))
