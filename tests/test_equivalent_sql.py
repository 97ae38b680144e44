"""Test that every job with an exact result matches its equivalent SQL on sample, edge-case and empty tables."""

import pytest

from stallbook.analytics import equivalent_sql as analytics_sql
from stallbook.analytics import favourites, loyalty, network, operations, pricing
from stallbook.identity import clusters, crosswalk
from stallbook.identity import equivalent_sql as identity_sql
from stallbook.marts import customer, delta, refresh
from stallbook.marts import equivalent_sql as marts_sql
from stallbook.plans import equivalent_sql as plans_sql
from stallbook.plans import load_trials, mart_trials
from stallbook.quality import equivalent_sql as quality_sql
from stallbook.quality import extracts, profile, stored
from stallbook.session import map_concurrently
from stallbook.sources import equivalent_sql as sources_sql
from stallbook.sources import staging, systems
from stallbook.streaming import equivalent_sql as streaming_sql
from stallbook.streaming import replays
from stallbook.warehouse import equivalent_sql as warehouse_sql
from stallbook.warehouse import history, star
from tests.comparison import assert_matches_sql, connect

EQUIVALENT_SQL = {
    systems.wide_system_orders: sources_sql.WIDE_SYSTEM_ORDERS,
    systems.two_table_system_orders: sources_sql.TWO_TABLE_SYSTEM_ORDERS,
    systems.three_table_system_orders: sources_sql.THREE_TABLE_SYSTEM_ORDERS,
    systems.external_site_orders: sources_sql.EXTERNAL_SITE_ORDERS,
    staging.stage_sources: sources_sql.DISTINCT_SOURCE_ROWS,
    staging.validate_sources: sources_sql.QUARANTINED_ROWS,
    load_trials.customer_upsert: plans_sql.CUSTOMER_UPSERT,
    load_trials.craftsman_upsert: plans_sql.CRAFTSMAN_UPSERT,
    load_trials.product_upsert: plans_sql.PRODUCT_UPSERT,
    load_trials.resolved_fact_rows: plans_sql.RESOLVED_FACT_ROWS,
    load_trials.fact_upsert: plans_sql.FACT_UPSERT,
    load_trials.new_product_ids: plans_sql.NEW_PRODUCT_IDS,
    load_trials.full_load: plans_sql.FULL_LOAD,
    load_trials.first_load: plans_sql.FIRST_LOAD,
    load_trials.interrupted_load: plans_sql.INTERRUPTED_LOAD,
    load_trials.changes_only_load: plans_sql.CHANGES_ONLY_LOAD,
    load_trials.external_site_load: plans_sql.EXTERNAL_SITE_LOAD,
    load_trials.double_insert_repair: plans_sql.DUPLICATE_KEY_REPAIR,
    history.dimension_history: warehouse_sql.DIMENSION_HISTORY,
    star.flat_orders: warehouse_sql.FLAT_ORDERS,
    delta.changed_orders: marts_sql.CHANGED_ORDERS,
    delta.affected_customers: marts_sql.AFFECTED_CUSTOMERS,
    customer.customer_monthly_figures: marts_sql.CUSTOMER_MONTHLY_METRICS,
    refresh.build_customer_mart: marts_sql.CUSTOMER_MART,
    refresh.build_craftsman_mart: marts_sql.CRAFTSMAN_MART,
    mart_trials.craftsman_refreshes: plans_sql.CRAFTSMAN_REFRESHES,
    mart_trials.successive_refreshes: marts_sql.CUSTOMER_MART,
    mart_trials.interrupted_refresh: plans_sql.INTERRUPTED_REFRESH,
    mart_trials.refresh_reports: plans_sql.REFRESH_REPORTS,
    mart_trials.inserted_months: plans_sql.INSERTED_MONTHS,
    mart_trials.updated_months: plans_sql.UPDATED_MONTHS,
    mart_trials.drift_since_mark: plans_sql.DRIFT_SINCE_WATERMARK,
    mart_trials.backfilled_mart: plans_sql.BACKFILLED_MART,
    mart_trials.mart_after_one_night: plans_sql.MART_AFTER_NIGHTLY_RUN,
    profile.external_site_profile: quality_sql.EXTERNAL_SITE_PROFILE,
    extracts.orphaned_orders: quality_sql.ORPHANED_ORDERS,
    extracts.attribute_conflicts: quality_sql.ATTRIBUTE_CONFLICTS,
    extracts.order_collisions: quality_sql.ORDER_COLLISIONS,
    extracts.system_overlap: quality_sql.SYSTEM_OVERLAP,
    extracts.reconcile_with_warehouse: quality_sql.RECONCILIATION,
    stored.incomplete_customer_months: quality_sql.INCOMPLETE_CUSTOMER_MONTHS,
    stored.repeated_keys: quality_sql.DUPLICATE_KEYS,
    stored.order_audit: quality_sql.ORDER_AUDIT,
    stored.order_accounting: quality_sql.ORDER_ACCOUNTING,
    stored.load_lateness: quality_sql.LOAD_LATENESS,
    crosswalk.customer_crosswalk: identity_sql.CUSTOMER_CROSSWALK,
    clusters.customer_clusters: identity_sql.CUSTOMER_CLUSTERS,
    favourites.category_profile: analytics_sql.CATEGORY_PROFILE,
    favourites.craftsman_profile: analytics_sql.CRAFTSMAN_PROFILE,
    favourites.favourite_craftsmen: analytics_sql.FAVOURITE_CRAFTSMEN,
    favourites.mixed_grain_audit: analytics_sql.MIXED_GRAIN_AUDIT,
    favourites.favourite_craftsman_offers: analytics_sql.FAVOURITE_CRAFTSMAN_OFFERS,
    loyalty.lifetime_summary: analytics_sql.LIFETIME_SUMMARY,
    loyalty.spend_trend: analytics_sql.SPEND_TREND,
    loyalty.loyalty_tiers: analytics_sql.LOYALTY_TIERS,
    loyalty.rfm_scores: analytics_sql.RFM_SCORES,
    loyalty.cohort_retention: analytics_sql.COHORT_RETENTION,
    loyalty.lapsed_customers: analytics_sql.LAPSED_CUSTOMERS,
    operations.completion_times: analytics_sql.COMPLETION_TIMES,
    operations.age_group_spend: analytics_sql.AGE_GROUP_SPEND,
    operations.revenue_rollup: analytics_sql.REVENUE_ROLLUP,
    operations.craftsman_leaderboard: analytics_sql.CRAFTSMAN_LEADERBOARD,
    operations.open_order_backlog: analytics_sql.OPEN_ORDER_BACKLOG,
    pricing.price_change_effect: analytics_sql.PRICE_CHANGE_EFFECT,
    network.products_bought_together: analytics_sql.PRODUCTS_BOUGHT_TOGETHER,
    network.similar_craftsmen: analytics_sql.SIMILAR_CRAFTSMEN,
    replays.replay_intake: streaming_sql.LANDED_ORDERS,
    replays.replay_two_table_assembly: streaming_sql.ASSEMBLED_ORDERS,
    replays.replay_external_load: streaming_sql.STREAMED_EXTERNAL_LOAD,
    replays.replay_mart_refresh: marts_sql.CUSTOMER_MART,
    replays.replay_loyalty_totals: streaming_sql.LOYALTY_TOTALS,
    replays.replay_load_volume: streaming_sql.LOAD_VOLUME,
}

# Surrogate key columns, whose values are arbitrary. The first column listed for each job must be unique.
GENERATED_ID_COLUMNS = {
    load_trials.fact_upsert: ["order_id"],
    load_trials.full_load: ["order_id"],
    load_trials.first_load: ["order_id", "customer_id", "craftsman_id", "product_id"],
    replays.replay_external_load: ["order_id"],
}


def check(spark, job, data_dir):
    result_df = job(spark, data_dir)
    generated_columns = GENERATED_ID_COLUMNS.get(
        job, ["id"] if "id" in result_df.columns else []
    )
    assert_matches_sql(
        result_df.drop(*generated_columns), EQUIVALENT_SQL[job], data_dir
    )
    if generated_columns:
        ids = [row[0] for row in result_df.select(generated_columns[0]).collect()]
        assert len(set(ids) - {None}) == len(ids)
    if generated_columns and "prior_id" in result_df.columns:
        existing_ids = {
            row[0]
            for row in connect(data_dir).sql("select order_id from f_order").fetchall()
        }
        for order_id, prior_id in result_df.select("order_id", "prior_id").collect():
            assert prior_id == (order_id if order_id in existing_ids else None)


@pytest.fixture(scope="module")
def sessions(spark, sample_dir, awkward_dir, empty_dir):
    """Return one SparkSession per data directory. The edge-case session shuffles and salts every join."""
    sessions_by_dir = {
        data_dir: spark.newSession()
        for data_dir in (sample_dir, awkward_dir, empty_dir)
    }
    sessions_by_dir[awkward_dir].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return sessions_by_dir


@pytest.mark.parametrize("job", EQUIVALENT_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql_on_sample_edge_case_and_empty_tables(spark, sessions, job):
    map_concurrently(
        spark, sessions, lambda data_dir: check(sessions[data_dir], job, data_dir)
    )
