"""Each job compared with its DuckDB statement over the same stored tables."""

from __future__ import annotations

import pytest

from casaflow.plans import cleaning, crawl, history, market
from tests.conftest import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (history.apartment_history, history.LOAD_APARTMENT_HISTORY_SQL),
    (history.house_history, history.LOAD_HOUSE_HISTORY_SQL),
    (history.dedupe_snapshot_rows, history.DEDUPE_SNAPSHOT_ROWS_SQL),
    (history.latest_weekly_snapshot, history.LATEST_WEEKLY_SNAPSHOT_SQL),
    (history.snapshot_calendar, history.SNAPSHOT_CALENDAR_SQL),
    (history.parse_snapshot_dates, history.PARSE_SNAPSHOT_DATES_SQL),
    (history.union_property_histories, history.UNION_PROPERTY_HISTORIES_SQL),
    (history.snapshot_file_inventory, history.SNAPSHOT_FILE_INVENTORY_SQL),
    (history.quarantine_snapshot_rows, history.QUARANTINE_SNAPSHOT_ROWS_SQL),
    (history.apply_value_corrections, history.APPLY_VALUE_CORRECTIONS_SQL),
    (cleaning.trim_text_columns, cleaning.TRIM_TEXT_COLUMNS_SQL),
    (cleaning.normalize_layout_comfort, cleaning.NORMALIZE_LAYOUT_COMFORT_SQL),
    (cleaning.category_counts, cleaning.CATEGORY_COUNTS_SQL),
    (cleaning.label_houses_by_keywords, cleaning.LABEL_HOUSES_BY_KEYWORDS_SQL),
    (cleaning.classify_building_type, cleaning.CLASSIFY_BUILDING_TYPE_SQL),
    (cleaning.keyword_title_filter, cleaning.KEYWORD_TITLE_FILTER_SQL),
    (cleaning.exclude_localities, cleaning.EXCLUDE_LOCALITIES_SQL),
    (cleaning.outlier_audit, cleaning.OUTLIER_AUDIT_SQL),
    (cleaning.clean_typed_listings, cleaning.CLEAN_TYPED_LISTINGS_SQL),
    (cleaning.clean_bounded_listings, cleaning.CLEAN_BOUNDED_LISTINGS_SQL),
    (cleaning.clean_statistical_listings, cleaning.CLEAN_STATISTICAL_LISTINGS_SQL),
    (cleaning.holdout_split, cleaning.HOLDOUT_SPLIT_SQL),
    (cleaning.impute_listings, cleaning.IMPUTE_LISTINGS_SQL),
    (cleaning.zscore_outlier_filter, cleaning.ZSCORE_OUTLIER_FILTER_SQL),
    (cleaning.standardize_columns, cleaning.STANDARDIZE_COLUMNS_SQL),
    (cleaning.fill_text_mode, cleaning.FILL_TEXT_MODE_SQL),
    (cleaning.drop_sparse_rows, cleaning.DROP_SPARSE_ROWS_SQL),
    (cleaning.drop_sparse_columns, cleaning.DROP_SPARSE_COLUMNS_SQL),
    (cleaning.coordinates_from_other_weeks, cleaning.COORDINATES_FROM_OTHER_WEEKS_SQL),
    (cleaning.missing_value_counts, cleaning.MISSING_VALUE_COUNTS_SQL),
    (cleaning.numeric_summary, cleaning.NUMERIC_SUMMARY_SQL),
    (cleaning.height_storeys, cleaning.HEIGHT_STOREYS_SQL),
    (cleaning.verify_total_price, cleaning.VERIFY_TOTAL_PRICE_SQL),
    (cleaning.listing_lookup, cleaning.LISTING_LOOKUP_SQL),
    (cleaning.duplicate_listing_groups, cleaning.DUPLICATE_LISTING_GROUPS_SQL),
    (market.price_per_area_metrics, market.PRICE_PER_AREA_METRICS_SQL),
    (market.criteria_filter, market.CRITERIA_FILTER_SQL),
    (market.top_priced_listings, market.TOP_PRICED_LISTINGS_SQL),
    (market.cheapest_per_locality, market.CHEAPEST_PER_LOCALITY_SQL),
    (market.locality_price_stats, market.LOCALITY_PRICE_STATS_SQL),
    (market.weekly_market_summary, market.WEEKLY_MARKET_SUMMARY_SQL),
    (market.listing_lifetimes, market.LISTING_LIFETIMES_SQL),
    (market.weekly_listing_churn, market.WEEKLY_LISTING_CHURN_SQL),
    (market.price_change_events, market.PRICE_CHANGE_EVENTS_SQL),
    (market.listing_price_history, market.LISTING_PRICE_HISTORY_SQL),
    (market.current_listings_upsert, market.CURRENT_LISTINGS_UPSERT_SQL),
    (market.shortlist_apartments, market.SHORTLIST_APARTMENTS_SQL),
    (market.top_ten_apartments, market.TOP_TEN_APARTMENTS_SQL),
    (market.attach_live_links, market.ATTACH_LIVE_LINKS_SQL),
    (market.house_market_summary, market.HOUSE_MARKET_SUMMARY_SQL),
    (market.locality_price_trend, market.LOCALITY_PRICE_TREND_SQL),
    (crawl.latest_page_fetch, crawl.LATEST_PAGE_FETCH_SQL),
    (crawl.index_page_coverage, crawl.INDEX_PAGE_COVERAGE_SQL),
    (crawl.ids_from_urls, crawl.IDS_FROM_URLS_SQL),
    (crawl.extract_index_links, crawl.EXTRACT_INDEX_LINKS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_statement(spark, base_dir, duck, job, sql):
    df = job(spark, base_dir)
    got = rows_of_spark(df)
    want = rows_of_duck(duck, sql)
    assert df.columns == [d[0] for d in duck.execute(sql).description]
    assert_same_rows(got, want)
