"""Tests that the models beat simple baselines on held-out orders, avoid data leakage and handle edge cases."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from stallbook import defaults
from stallbook.analytics import bundles, estimates, favourites, network
from stallbook.identity.matching import external_customer_matches
from stallbook.learning.completion import completion_forecast
from stallbook.learning.outlook import churn_scores, spend_forecast
from stallbook.learning.product_types import filled_product_types
from stallbook.learning.recommendations import product_recommendations
from stallbook.learning.segments import customer_segments
from stallbook.model import FACT, PRODUCT
from stallbook.warehouse.equivalent_sql import ORDERS
from tests.builders import (
    make_edge_case_tables,
    make_patterned_tables,
    make_order,
    product,
    make_warehouse_tables,
    write_tables,
)
from tests.comparison import connect, collect_sorted_rows

MODELS = [
    churn_scores,
    spend_forecast,
    completion_forecast,
    customer_segments,
    product_recommendations,
    filled_product_types,
]
OTHER_JOBS_WITHOUT_SQL = [
    bundles.frequent_category_sets,
    estimates.active_customers,
    estimates.order_quantiles,
    estimates.heavy_keys,
    favourites.control_group,
    network.craftsman_influence,
    external_customer_matches,
]


@pytest.fixture(scope="module", params=["realistic", "made-up"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "realistic":
        return sample_dir
    return write_tables(
        tmp_path_factory.mktemp("habitual"), make_patterned_tables(seed=5)
    )


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def clipped_log1p(amounts):
    return np.log1p(amounts.astype(float).clip(lower=0))


def test_churn_scores_beat_auc_and_brier_score_baselines(spark, data_dir):
    scores = churn_scores(spark, data_dir).toPandas()
    churned = scores.churned
    assert roc_auc(scores.churn_probability, churned) > roc_auc(
        scores.recency_days, churned
    )
    assert ((scores.churn_probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_spend_forecast_beats_previous_quarter_baseline(spark, data_dir):
    log_spend = clipped_log1p(spend_forecast(spark, data_dir).toPandas())
    mse = (
        log_spend[["predicted_money", "previous_money"]]
        .sub(log_spend.actual_money, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.predicted_money < mse.previous_money


def test_completion_forecast_beats_median_duration_baseline(spark, data_dir):
    completed_filter = f"order_status = 'done' and days >= 0 and order_completion_date < '{defaults.COMPLETION_CUTOFF}'"
    [(median,)] = (
        connect(data_dir)
        .sql(f"select median(days) from ({ORDERS}) where {completed_filter}")
        .fetchall()
    )
    forecast = completion_forecast(spark, data_dir).dropna().toPandas()
    assert (forecast.predicted_days - forecast.actual_days).abs().mean() < 0.8 * (
        median - forecast.actual_days
    ).abs().mean()


def test_segments_have_lower_inertia_than_single_feature_quintiles(spark, data_dir):
    customers = customer_segments(spark, data_dir).toPandas()
    log_features = clipped_log1p(
        customers[["recency_days", "count_order", "customer_money"]]
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            (scaled_features - scaled_features.groupby(labels).transform("mean"))
            .pow(2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(customers.segment).mean()
    nearest_centroid = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.sort_values("customer_money").index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == customers.segment).mean() >= 0.95
    for feature in scaled_features:
        assert compute_inertia(customers.segment) < compute_inertia(
            (scaled_features[feature].rank(method="first") - 1)
            * 5
            // len(scaled_features)
        )
    rerun_df = customer_segments(spark, data_dir).select("customer_id", "segment")
    assert collect_sorted_rows(rerun_df) == sorted(
        zip(customers.customer_id, customers.segment, strict=True)
    )


@pytest.mark.parametrize(
    "prices",
    [
        ["10.00", "10.01", "10.02", "5000", "5001", "5002", "5003", "5004"],
        [f"{10**power}.0{cents}" for power in (2, 3, 4, 5) for cents in range(3)],
        ["10.00", "10.01"],
        ["1", "2", "3", "4"],
    ],
)
def test_tightly_clustered_customers_use_as_many_segments_as_possible(
    spark, tmp_path, prices
):
    orders = [
        make_order(i, customer_id=i, product_id=i % len(prices)) for i in range(120)
    ]
    data_dir = write_tables(
        tmp_path,
        make_warehouse_tables(orders, *map(product, range(len(prices)), prices)),
    )
    segments = [
        segment
        for _, segment in sorted(
            {row[-2:] for row in customer_segments(spark, data_dir).collect()}
        )
    ]
    assert len(segments) == len(prices)
    assert segments == sorted(segments) and set(segments) == set(
        range(min(5, len(prices)))
    )


def test_spend_and_churn_windows_span_exactly_three_months_from_cutoff(spark, tmp_path):
    order_dates = [
        "2024-05-31",
        "2024-06-01",
        "2024-08-31",
        "2024-09-01",
        "2024-11-30",
        "2024-12-01",
    ]
    orders = [
        make_order(i, order_date, customer_id=i)
        for i, order_date in enumerate(order_dates)
    ]
    orders += [
        make_order(10 + i, "2023-01-01", customer_id=i) for i in range(len(order_dates))
    ]
    data_dir = write_tables(tmp_path, make_warehouse_tables(orders))
    spend = [
        row[1:]
        for row in collect_sorted_rows(
            spend_forecast(spark, data_dir).drop("predicted_money")
        )
    ]
    assert spend == [(0, 0), (100, 0), (100, 0), (0, 100), (0, 100), (0, 0)]
    churned = collect_sorted_rows(
        churn_scores(spark, data_dir)
        .where("churned")
        .select("customer_id", "recency_days")
    )
    assert churned == [(0, 93), (1, 92), (2, 1), (5, 609)]


def test_actual_days_is_null_unless_order_is_done_with_valid_duration(spark, tmp_path):
    orders = [
        make_order(1, "2024-06-30", days=3),
        make_order(2, "2024-07-01", days=4),
        make_order(3, "2024-07-01", days=0),
        make_order(4, "2024-07-02", days=-1),
        make_order(5, "2024-07-02", days=5, order_status="delivery"),
        make_order(6, "2024-07-02"),
    ]
    forecast_df = completion_forecast(
        spark, write_tables(tmp_path, make_warehouse_tables(orders))
    )
    assert collect_sorted_rows(forecast_df.drop("predicted_days")) == [
        (2, 4),
        (3, 0),
        (4, None),
        (5, None),
        (6, None),
    ]


def load_purchases(data_dir, comparison_op):
    purchases = defaultdict(set)
    sql = f"select customer_id, product_id from f_order where order_created_date {comparison_op} ?"
    for buyer, item in (
        connect(data_dir).execute(sql, [defaults.RECOMMENDATION_CUTOFF]).fetchall()
    ):
        purchases[buyer].add(item)
    return purchases


def get_validated_recommendations(spark, data_dir):
    past_purchases = load_purchases(data_dir, "<")
    recs_by_buyer = defaultdict(list)
    for buyer, *rec in collect_sorted_rows(product_recommendations(spark, data_dir)):
        recs_by_buyer[buyer].append(rec)
    catalogue = set().union(*past_purchases.values())
    assert recs_by_buyer.keys() == {
        buyer for buyer, items in past_purchases.items() if items != catalogue
    }
    for buyer, recs in recs_by_buyer.items():
        ranks, items, scores = zip(*recs, strict=True)
        assert ranks == tuple(
            range(1, min(10, len(catalogue - past_purchases[buyer])) + 1)
        )
        assert len(set(items) & catalogue - past_purchases[buyer]) == len(items)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        buyer: {item for _, item, _ in recs} for buyer, recs in recs_by_buyer.items()
    }


def test_recommendation_hit_rate_beats_best_seller_baseline(spark, data_dir):
    past_purchases = load_purchases(data_dir, "<")
    held_out_purchases = load_purchases(data_dir, ">=")
    buyer_counts = Counter(item for items in past_purchases.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_recs = {
        buyer: set(
            islice(
                (item for item in best_sellers if item not in past_purchases[buyer]), 10
            )
        )
        for buyer in past_purchases
    }

    def count_hits(recs_by_buyer):
        return sum(
            bool(items & held_out_purchases[buyer])
            for buyer, items in recs_by_buyer.items()
        )

    assert count_hits(get_validated_recommendations(spark, data_dir)) > count_hits(
        baseline_recs
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_recommendations_are_complete_on_edge_case_tables(spark, awkward_dir):
    assert get_validated_recommendations(spark, awkward_dir)


def test_product_type_imputation_meets_min_accuracy_and_fills_all_nulls(
    spark, data_dir
):
    products = filled_product_types(spark, data_dir).toPandas()
    labelled = products.dropna(subset="product_type")
    assert (labelled.predicted_type == labelled.product_type).mean() >= 0.7
    assert (labelled.filled_type == labelled.product_type).all()
    assert products.filled_type.isin(labelled.product_type).all()


def test_product_type_prediction_has_no_label_leakage(spark, tmp_path):
    product_without_text = product(
        2, None, None, product_name=None, product_description=None
    )
    data_dir = write_tables(
        tmp_path, {PRODUCT: [product(1, kind="glass"), product_without_text]}
    )
    assert collect_sorted_rows(filled_product_types(spark, data_dir)) == [
        (1, "glass", None, "glass"),
        (2, None, "glass", "glass"),
    ]

    for product_id in range(2, 8):
        data_dir = write_tables(
            tmp_path / str(product_id),
            {PRODUCT: [product(1, kind="glass"), product(product_id)]},
        )
        assert [
            row[2] for row in collect_sorted_rows(filled_product_types(spark, data_dir))
        ] == ["toys", "glass"]


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (churn_scores, defaults.CUSTOMER_CUTOFF, ["customer_id", "churn_probability"]),
        (spend_forecast, defaults.CUSTOMER_CUTOFF, ["customer_id", "predicted_money"]),
        (
            completion_forecast,
            defaults.COMPLETION_CUTOFF,
            ["order_id", "predicted_days"],
        ),
        (
            product_recommendations,
            defaults.RECOMMENDATION_CUTOFF,
            ["customer_id", "product_id", "score"],
        ),
    ],
)
def test_predictions_ignore_outcomes_on_or_after_cutoff(
    spark, tmp_path, model, cutoff, columns
):
    tables = make_edge_case_tables(seed=3)
    predictions = collect_sorted_rows(
        model(spark, write_tables(tmp_path / "true", tables)).select(columns)
    )
    for row in tables[FACT]:
        if row["order_created_date"] and row["order_created_date"] >= cutoff:
            row.update(order_status="cancelled", order_completion_date=None)
            if model is not completion_forecast:
                row.update(order_created_date=None)
        elif row["order_completion_date"] and row["order_completion_date"] >= cutoff:
            row.update(order_status="delivery", order_completion_date=None)
    assert (
        collect_sorted_rows(
            model(spark, write_tables(tmp_path / "altered", tables)).select(columns)
        )
        == predictions
    )
    assert predictions
    assert all(0 <= row[-1] < float("inf") for row in predictions)


@pytest.mark.parametrize("model", MODELS)
def test_model_handles_single_customer(spark, tmp_path, model):
    orders = [make_order(1, "2024-05-20"), make_order(2, "2024-08-01", product_id=2)]
    result_df = model(spark, write_tables(tmp_path, make_warehouse_tables(orders)))
    assert all(row[-1] is not None for row in result_df.collect())


@pytest.mark.parametrize("job", MODELS + OTHER_JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
