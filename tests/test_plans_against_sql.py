"""Compare every plan that can be expressed in SQL with the result of its DuckDB reference query."""

import pytest

from homeledger.plans import (
    cleaning,
    cleaning_sql,
    extraction,
    extraction_sql,
    loading,
    loading_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from homeledger.warehouse.model import (
    LISTINGS,
    LOCATIONS,
    PRICES,
    PROPERTY_TYPES,
    TABLES,
)
from tests.support import (
    assert_matches_sql,
    read_rows,
    collect_rows,
    submit_selected_plans,
)

SQL_BY_PLAN = {
    extraction.pages_to_refetch: extraction_sql.PAGES_TO_REFETCH,
    cleaning.clean_listing_batches: cleaning_sql.CLEAN_LISTING_BATCHES,
    cleaning.clean_csv_round_trip: cleaning_sql.CLEAN_CSV_ROUND_TRIP,
    cleaning.rejected_listing_rows: cleaning_sql.REJECTED_LISTING_ROWS,
    cleaning.batch_reconciliation: cleaning_sql.BATCH_RECONCILIATION,
    cleaning.dedupe_by_listing_id: cleaning_sql.DEDUPE_BY_LISTING_ID,
    cleaning.dedupe_by_signature: cleaning_sql.DEDUPE_BY_SIGNATURE,
    cleaning.raw_field_profile: cleaning_sql.RAW_FIELD_PROFILE,
    cleaning.late_row_profile: cleaning_sql.LATE_ROW_PROFILE,
    cleaning.batch_to_batch_changes: cleaning_sql.BATCH_TO_BATCH_CHANGES,
    cleaning.listing_attribute_history: cleaning_sql.LISTING_ATTRIBUTE_HISTORY,
    loading.create_warehouse: loading_sql.CREATE_WAREHOUSE,
    loading.load_warehouse: loading_sql.LOAD_WAREHOUSE,
    loading.load_database_warehouse: loading_sql.LOAD_DATABASE_WAREHOUSE,
    loading.backfill_warehouse: loading_sql.BACKFILL_WAREHOUSE,
    loading.daily_listing_run: loading_sql.DAILY_LISTING_RUN,
    loading.resume_load_after_stop: loading_sql.RESUME_LOAD_AFTER_STOP,
    loading.storage_cast_check: loading_sql.STORAGE_CAST_CHECK,
    loading.refresh_weekly_report: loading_sql.REFRESH_WEEKLY_REPORT,
    loading.warehouse_integrity_audit: loading_sql.WAREHOUSE_INTEGRITY_AUDIT,
    loading.listing_history_audit: loading_sql.LISTING_HISTORY_AUDIT,
    loading.merge_case_variant_listings: loading_sql.MERGE_CASE_VARIANT_LISTINGS,
    loading.compact_warehouse: loading_sql.COMPACT_WAREHOUSE,
    loading.repair_warehouse_references: loading_sql.REPAIR_WAREHOUSE_REFERENCES,
    reports.median_price_by_city_type: reports_sql.MEDIAN_PRICE_BY_CITY_TYPE,
    reports.raw_to_median_report: reports_sql.RAW_TO_MEDIAN_REPORT,
    reports.weekly_price_per_sqm: reports_sql.WEEKLY_PRICE_PER_SQM,
    reports.repriced_listings: reports_sql.REPRICED_LISTINGS,
    reports.weekly_new_listings: reports_sql.WEEKLY_NEW_LISTINGS,
    reports.market_rollup: reports_sql.MARKET_ROLLUP,
    reports.district_price_ranking: reports_sql.DISTRICT_PRICE_RANKING,
    reports.price_by_bedrooms: reports_sql.PRICE_BY_BEDROOMS,
    reports.price_band_distribution: reports_sql.PRICE_BAND_DISTRIBUTION,
    reports.unit_price_outliers: reports_sql.UNIT_PRICE_OUTLIERS,
    reports.rolling_price_trend: reports_sql.ROLLING_PRICE_TREND,
    reports.weekly_price_cuts: reports_sql.WEEKLY_PRICE_CUTS,
    reports.month_end_market: reports_sql.MONTH_END_MARKET,
    reports.current_asking_prices: reports_sql.CURRENT_ASKING_PRICES,
    reports.price_change_events: reports_sql.PRICE_CHANGE_EVENTS,
    reports.price_periods: reports_sql.PRICE_PERIODS,
    reports.top_price_drops: reports_sql.TOP_PRICE_DROPS,
    reports.weekly_active_inventory: reports_sql.WEEKLY_ACTIVE_INVENTORY,
    reports.days_on_market: reports_sql.DAYS_ON_MARKET,
    reports.listing_survival_curve: reports_sql.LISTING_SURVIVAL_CURVE,
    models.near_duplicate_listings: models_sql.NEAR_DUPLICATE_LISTINGS,
    models.comparable_listings: models_sql.COMPARABLE_LISTINGS,
    models.resolve_property_identity: models_sql.RESOLVE_PROPERTY_IDENTITY,
    models.relisting_chains: models_sql.RELISTING_CHAINS,
    models.matched_price_index: models_sql.MATCHED_PRICE_INDEX,
    streams.stream_load_warehouse: streams_sql.STREAM_LOAD_WAREHOUSE,
    streams.stream_latest_listings: streams_sql.STREAM_LATEST_LISTINGS,
    streams.stream_new_listing_volume: streams_sql.STREAM_NEW_LISTING_VOLUME,
    streams.stream_listing_spells: streams_sql.STREAM_LISTING_SPELLS,
    streams.stream_weekly_price_per_sqm: streams_sql.STREAM_WEEKLY_PRICE_PER_SQM,
    streams.stream_price_alerts: streams_sql.STREAM_PRICE_ALERTS,
}
ORDERED_PLANS = (
    reports.median_price_by_city_type,
    reports.raw_to_median_report,
    reports.weekly_price_per_sqm,
    reports.repriced_listings,
)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return submit_selected_plans(
        request,
        test_plan_equals_its_statement,
        lambda plan: plan(spark, data_dir).toArrow(),
    )


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_equals_its_statement(results, data_dir, plan):
    assert_matches_sql(
        results[plan].result(),
        data_dir,
        SQL_BY_PLAN[plan],
        ordered=plan in ORDERED_PLANS,
    )


@pytest.mark.parametrize(
    "plan, table, statement",
    [
        (loading.upsert_locations, LOCATIONS, loading_sql.LOCATIONS_WITHOUT_IDS),
        (
            loading.upsert_property_types,
            PROPERTY_TYPES,
            loading_sql.PROPERTY_TYPES_WITHOUT_IDS,
        ),
        (loading.upsert_listings, LISTINGS, loading_sql.LISTINGS_WITHOUT_IDS),
        (loading.upsert_price_history, PRICES, loading_sql.PRICES_WITHOUT_IDS),
    ],
    ids=[table.name for table in TABLES],
)
def test_upsert_preserves_existing_ids_and_assigns_unused_ids(
    spark, data_dir, plan, table, statement
):
    merged_df = plan(spark, data_dir)
    id_column = table.id_column
    assert_matches_sql(merged_df.drop(id_column), data_dir, statement)

    rows = collect_rows(merged_df)
    existing_by_id = {row[id_column]: row for row in read_rows(data_dir, table.name)}
    used_ids = {
        row.get(id_column)
        for warehouse_table in TABLES
        for row in read_rows(data_dir, warehouse_table.name)
    }
    assert len({row[id_column] for row in rows}) == len(rows)
    for row in rows:
        if row[id_column] in used_ids:
            assert all(
                row[name] == existing_by_id[row[id_column]][name]
                for name in (*table.natural_key, "created_at")
                if name in row
            )
    if table is not PRICES:
        assert existing_by_id.keys() <= {row[id_column] for row in rows}
    else:
        assert all(
            (row[id_column] in existing_by_id) == (row["action"] != "inserted")
            for row in rows
        )
