"""Each query against an independent DuckDB statement of the same result."""

import inspect

import pytest

from barforge.plans import analytics, curation, extraction, reports
from barforge.plans.defaults import RUN_INSERTED_AT
from oracle import assert_same_rows, scale_dir

CASES = [
    (curation, "curate_prices"),
    (curation, "explode_raw_bars"),
    (curation, "quarantine_rejected_bars"),
    (curation, "point_in_time_bars"),
    (analytics, "daily_returns"),
    (analytics, "moving_averages"),
    (analytics, "rolling_volatility"),
    (analytics, "weekly_bars"),
    (analytics, "monthly_bars"),
    (analytics, "top_movers_by_day"),
    (analytics, "volume_leaders"),
    (analytics, "as_of_close"),
    (analytics, "stale_symbols"),
    (analytics, "max_drawdown"),
    (analytics, "adjusted_ohlc"),
    (analytics, "adjustment_events"),
    (analytics, "ohlc_sanity_report"),
    (analytics, "symbol_coverage"),
    (analytics, "trading_day_gaps"),
    (analytics, "gap_refetch_requests"),
    (analytics, "latest_bar_per_symbol"),
    (analytics, "return_correlations"),
    (analytics, "market_correlation"),
    (extraction, "normalize_symbol_universe"),
    (extraction, "select_symbols"),
    (extraction, "lookback_window"),
    (extraction, "fetch_history"),
    (extraction, "error_envelopes"),
    (extraction, "source_availability"),
    (extraction, "dedup_provider_bars"),
    (reports, "preview_raw"),
    (reports, "target_duplicate_report"),
    (reports, "unknown_tickers"),
    (reports, "bar_restatements"),
    (reports, "first_vs_latest_values"),
    (reports, "reconcile_raw_target"),
    (reports, "raw_json_validity"),
    (reports, "split_rejects"),
    (reports, "payload_status_report"),
    (reports, "loads_per_day"),
    (reports, "load_audit"),
    (reports, "validate_raw_loads"),
    (reports, "provider_bar_validation"),
    (reports, "universe_without_data"),
    (reports, "bar_version_history"),
    (reports, "provider_vs_raw_diff"),
    (extraction, "flatten_wide_frame"),
    (reports, "load_latency_report"),
    (reports, "restatement_summary"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_duckdb(spark, module, name, scale):
    folder = scale_dir(scale)
    sql = getattr(module, name.upper() + "_SQL")
    job = getattr(module, name)
    stamped = {"inserted_at": RUN_INSERTED_AT} if "inserted_at" in inspect.signature(job).parameters else {}
    assert_same_rows(job(spark, folder, **stamped), folder, sql, digits=6)


def test_correlations_do_not_depend_on_blocks(spark):
    from barforge.operators import analytics as A
    from barforge.operators.correlation import return_correlations

    folder = scale_dir("sf0.1")
    returns = A.daily_returns(analytics.curated(spark, folder))
    assert_same_rows(
        return_correlations(returns, 60, blocks=5), folder, analytics.RETURN_CORRELATIONS_SQL, digits=6
    )
