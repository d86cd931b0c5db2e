"""Check that each query expressible in plain SQL matches its reference SQL."""

import pytest

from tests.support import assert_rows_equal
from variantry.queries import (
    chat,
    comparisons,
    diagnostics,
    files,
    over_time,
    quality,
    recommendations,
    reports,
    variants,
)

SQL_BY_QUERY = {
    files.discover_datasets: files.DATASET_LISTING_SQL,
    files.log_decision_changes: files.DECISION_CHANGES_SQL,
    quality.validation_findings: quality.VALIDATION_FINDINGS_SQL,
    quality.validate_experiments: quality.VALIDATION_VERDICTS_SQL,
    quality.quarantine_bad_rows: quality.INVALID_ROWS_SQL,
    quality.duplicate_rows: quality.DUPLICATE_ROWS_SQL,
    quality.partner_conflicts: quality.PARTNER_CONFLICTS_SQL,
    quality.parse_dates: quality.PARSED_DATES_SQL,
    quality.parse_money: quality.PARSED_MONEY_SQL,
    quality.raw_variant_sums: quality.UNVALIDATED_SUMS_SQL,
    quality.profile_columns: quality.COLUMN_PROFILES_SQL,
    variants.variant_metrics: variants.VARIANT_METRICS_SQL,
    variants.variant_sample_stats: variants.SAMPLE_STATISTICS_SQL,
    variants.pooled_mid_ranks: variants.POOLED_MID_RANKS_SQL,
    variants.rank_variants: variants.VARIANT_STANDINGS_SQL,
    variants.cashback_tradeoff: variants.CASHBACK_TRADEOFF_SQL,
    comparisons.effect_sizes: comparisons.EFFECT_SIZES_SQL,
    recommendations.learn_cashback_response: recommendations.CASHBACK_RESPONSE_SQL,
    diagnostics.outlier_rows: diagnostics.OUTLIER_ROWS_SQL,
    over_time.calendar_gaps: over_time.CALENDAR_GAPS_SQL,
    over_time.unequal_exposure_audit: over_time.UNEQUAL_EXPOSURE_SQL,
    over_time.overlapping_experiments: over_time.PARTNER_OVERLAPS_SQL,
    over_time.daily_leader_history: over_time.DAILY_LEADERS_SQL,
    reports.report_metric_cells: reports.METRIC_CELLS_SQL,
    reports.chart_data: reports.CHART_BARS_SQL,
    chat.match_chat_requests: chat.KEYWORD_MATCHES_SQL,
    chat.trim_chat_history: chat.TRIMMED_HISTORY_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    result_df = query(spark, tables.folder)
    expected = tables.sql(SQL_BY_QUERY[query])
    assert_rows_equal(result_df, expected)
    assert result_df.columns == list(expected[0])
