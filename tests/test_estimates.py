"""Tests that sketches, samples and frequent itemsets stay within their error bounds of the exact results."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stallbook.analytics import bundles, estimates, favourites
from stallbook.marts.equivalent_sql import most_frequent_sql
from stallbook.warehouse.equivalent_sql import ORDERS
from tests.builders import make_order, product, make_warehouse_tables, write_tables
from tests.comparison import connect, collect_sorted_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return connect(data_dir).sql(f"with sold as ({ORDERS}) {sql}").fetchall()


def test_active_customers(spark, data_dir):
    sql = """
    select m.product_type, m.report_period, count(*) filter (s.report_period = m.report_period),
        count(distinct customer_id) filter (s.report_period = m.report_period), count(distinct customer_id)
    from (select product_type, report_period, min(order_created_date) as first_day from sold group by all) m
    join sold s on s.product_type is not distinct from m.product_type
        and date_diff('month', s.order_created_date, m.first_day) between 0 and 11
    group by all
    """
    expected = {row[:3]: row[3:] for row in run_exact_query(data_dir, sql)}
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(estimates.active_customers(spark, data_dir))
    }
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in expected.items()
    }


def test_sketches_stay_accurate_beyond_capacity(spark, tmp_path):
    customer_ids = [*range(20_000), *[7] * 10_000, *[8] * 160, *[9] * 70]
    data_dir = write_tables(
        tmp_path,
        make_warehouse_tables(
            [
                make_order(i, customer_id=customer_id)
                for i, customer_id in enumerate(customer_ids)
            ]
        ),
    )
    assert estimates.active_customers(
        spark, data_dir
    ).first().customers_month == pytest.approx(20_000, rel=0.05)
    heavy_keys_df = (
        estimates.heavy_keys(spark, data_dir)
        .where("entity = 'customer'")
        .select("entity_id", "estimated_orders")
    )
    assert dict(heavy_keys_df.collect()) == pytest.approx(
        {7: 10_001, 8: 161}, abs=len(customer_ids) / 1000
    )


def test_order_quantiles(spark, data_dir):
    sql = """
    select product_type, measure, list(value)
    from (unpivot (select product_type, product_price::double as price, days::double as days from sold)
        on price, days into name measure value value)
    group by all
    """
    groups = {
        (product_type, measure): np.array(values)
        for product_type, measure, values in run_exact_query(data_dir, sql)
    }
    actual = estimates.order_quantiles(spark, data_dir).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups[row.product_type, row.measure]
        assert row.value_count == len(values)
        for name, quantile in estimates.QUANTILES.items():
            estimate = float(row[name])
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.005
                <= quantile
                <= (values <= estimate).mean() + 0.005
            )


def test_heavy_keys(spark, data_dir):
    actual = estimates.heavy_keys(spark, data_dir).collect()
    for entity in ("customer", "craftsman", "product"):
        counts = dict(
            run_exact_query(
                data_dir, f"select {entity}_id, count(*) from f_order group by all"
            )
        )
        total, entity_rows = sum(counts.values()), [
            row for row in actual if row.entity == entity
        ]
        assert {
            key for key, order_count in counts.items() if order_count >= total / 200
        } <= {row.entity_id for row in entity_rows}
        for row in entity_rows:
            assert counts[row.entity_id] >= total / 400
            assert abs(row.estimated_orders - counts[row.entity_id]) <= math.ceil(
                total / 1000
            )
            assert row.total_orders == total


def test_frequent_category_sets(spark, data_dir):
    sql = "select list(distinct product_type) from sold where product_type is not null group by customer_id"
    baskets = [sorted(basket) for (basket,) in run_exact_query(data_dir, sql)]
    item_counts = Counter(item for basket in baskets for item in basket)
    itemset_counts = Counter()
    for basket in baskets:
        frequent_items = [
            item for item in basket if item_counts[item] * 10 >= len(baskets)
        ]
        itemset_counts.update(
            subset
            for size in range(2, len(frequent_items) + 1)
            for subset in combinations(frequent_items, size)
        )
    expected = sorted(
        (
            "|".join(itemset),
            len(itemset),
            customer_count,
            support,
            support / math.prod(item_counts[item] / len(baskets) for item in itemset),
        )
        for itemset, customer_count in itemset_counts.items()
        if (support := customer_count / len(baskets)) >= 0.1
    )
    assert expected
    assert collect_sorted_rows(bundles.frequent_category_sets(spark, data_dir)) == [
        pytest.approx(row) for row in expected
    ]


def test_min_support_threshold_is_inclusive(spark, tmp_path):
    orders = [
        make_order(customer_id, customer_id=customer_id) for customer_id in range(30)
    ]
    orders += [
        make_order(100 + customer_id, customer_id=customer_id, product_id=2)
        for customer_id in range(3)
    ]
    data_dir = write_tables(
        tmp_path, make_warehouse_tables(orders, product(2, kind="glass"))
    )
    assert collect_sorted_rows(bundles.frequent_category_sets(spark, data_dir)) == [
        ("glass|toys", 2, 3, 0.1, 1.0)
    ]


def test_control_group_is_deterministic_ten_percent_stratified_sample(
    spark, data_dir, request
):
    sql = f"""
    select customer_id, stratum from (select distinct customer_id from sold)
    left join ({most_frequent_sql("sold", "customer_id", "product_type", "stratum")}) using (customer_id)
    """
    strata = dict(run_exact_query(data_dir, sql))
    stratum_sizes = Counter(strata.values())
    assignments = collect_sorted_rows(favourites.control_group(spark, data_dir))
    assert [row[:3] for row in assignments] == [
        (customer_id, strata[customer_id], stratum_sizes[strata[customer_id]])
        for customer_id in sorted(strata)
    ]
    control_counts = Counter(
        stratum for _, stratum, _, in_control in assignments if in_control
    )
    assert all(
        abs(control_counts[stratum] - size / 10) < 1
        for stratum, size in stratum_sizes.items()
    )

    assert (
        collect_sorted_rows(
            favourites.control_group(spark, data_dir, campaign="spring")
        )
        != assignments
    )
    request.getfixturevalue("many_tasks")
    assert collect_sorted_rows(favourites.control_group(spark, data_dir)) == assignments
