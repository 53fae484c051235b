"""Each query with reference SQL returns the same rows as DuckDB running that SQL.

Runs on the small copy of the tables that carries NULLs, NaN, repeated rows and repeated keys,
and on the 0.001 scale tables.
"""

import os

import pytest

from alphaframe.plans import classes, panel, portfolios, publishing, signals
from compare import assert_frames_match, duckdb_result

CASES = {
    "signal_diagnostics": (signals.signal_diagnostics, signals.SIGNAL_DIAGNOSTICS_SQL),
    "daily_ic_nullable": (signals.daily_ic_nullable, signals.DAILY_IC_NULLABLE_SQL),
    "rolling_ic_strict": (signals.rolling_ic_strict, signals.ROLLING_IC_STRICT_SQL),
    "pooled_ic": (signals.pooled_ic, signals.POOLED_IC_SQL),
    "fold_ic": (signals.fold_ic, signals.FOLD_IC_SQL),
    "cross_sectional_ranks": (signals.cross_sectional_ranks, signals.CROSS_SECTIONAL_RANKS_SQL),
    "ic_histogram": (signals.ic_histogram, signals.IC_HISTOGRAM_SQL),
    "r2_oos": (signals.r2_oos, signals.R2_OOS_SQL),
    "forecast_mse": (signals.forecast_mse, signals.FORECAST_MSE_SQL),
    "leakage_flag": (signals.leakage_flag, signals.LEAKAGE_FLAG_SQL),
    "best_rolling_model": (signals.best_rolling_model, signals.BEST_ROLLING_MODEL_SQL),
    "newey_west_tstat": (signals.newey_west_tstat, signals.NEWEY_WEST_SQL),
    "ic_by_universe": (signals.ic_by_universe, signals.IC_BY_UNIVERSE_SQL),
    "publish_predictions": (publishing.publish_predictions, publishing.PUBLISH_PREDICTIONS_SQL),
    "ingest_factors": (panel.clean_factor_table, panel.INGEST_FACTORS_SQL),
    "model_scores": (panel.model_scores, panel.MODEL_SCORES_QUERY_SQL),
    "forward_excess_return": (panel.forward_excess_return, panel.FORWARD_EXCESS_RETURN_SQL),
    "trading_calendar": (panel.trading_calendar, panel.TRADING_CALENDAR_SQL),
    "calendar_alignment": (panel.calendar_alignment, panel.CALENDAR_ALIGNMENT_SQL),
    "return_stats": (panel.return_stats, panel.RETURN_STATS_SQL),
    "return_stats_summary": (panel.return_stats_summary, panel.RETURN_STATS_SUMMARY_SQL),
    "size_value_labels": (panel.size_value_labels, panel.SIZE_VALUE_LABELS_SQL),
    "size_value_grid": (panel.size_value_grid, panel.SIZE_VALUE_GRID_SQL),
    "size_value_marginals": (panel.size_value_marginals, panel.SIZE_VALUE_MARGINALS_SQL),
    "panel_coverage": (panel.panel_coverage, panel.PANEL_COVERAGE_SQL),
    "cross_section_profile": (panel.cross_section_profile, panel.CROSS_SECTION_PROFILE_SQL),
    "thinnest_dates": (panel.thinnest_dates, panel.THINNEST_DATES_SQL),
    "return_quality_report": (panel.return_quality_report, panel.RETURN_QUALITY_REPORT_SQL),
    "restatements": (panel.restatements, panel.RESTATEMENTS_SQL),
    "duplicate_keys": (panel.duplicate_keys, panel.DUPLICATE_KEYS_SQL),
    "factor_features": (panel.factor_features, panel.FACTOR_FEATURES_SQL),
    "asset_features": (panel.asset_features, panel.ASSET_FEATURES_SQL),
    "feature_panel": (panel.feature_panel, panel.FEATURE_PANEL_SQL),
    "ingest_returns": (panel.ingest_returns, panel.INGEST_RETURNS_SQL),
    "backtest_forward": (portfolios.forward_backtest, portfolios.BACKTEST_FORWARD_SQL),
    "long_short_holdings": (portfolios.long_short_holdings, portfolios.LONG_SHORT_HOLDINGS_SQL),
    "rebalance_dates": (portfolios.rebalance_calendar, portfolios.REBALANCE_DATES_SQL),
    "portfolio_report": (portfolios.performance_report, portfolios.PORTFOLIO_REPORT_SQL),
    "growth_curves": (portfolios.growth_curves, portfolios.GROWTH_CURVES_SQL),
    "cost_grid": (portfolios.cost_grid, portfolios.COST_GRID_SQL),
    "momentum_backtest": (portfolios.momentum_backtest, portfolios.MOMENTUM_BACKTEST_SQL),
    "backtest_daily": (portfolios.daily_backtest, portfolios.BACKTEST_DAILY_SQL),
    "daily_holdings": (portfolios.daily_holdings, portfolios.DAILY_HOLDINGS_SQL),
    "size_value_pnl": (portfolios.size_value_pnl, portfolios.SIZE_VALUE_PNL_SQL),
    "execution_delay": (portfolios.execution_delay, portfolios.EXECUTION_DELAY_SQL),
    "score_classes": (classes.score_classes, classes.SCORE_CLASSES_SQL),
    "cross_entropy": (classes.cross_entropy, classes.CROSS_ENTROPY_SQL),
    "accuracy": (classes.accuracy, classes.ACCURACY_SQL),
}

FOLDERS = os.environ.get("REFERENCE_SQL_FOLDERS", "odd").split(",")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    query, sql = CASES[name]
    assert_frames_match(query(spark, root), duckdb_result(root, sql), rel=1e-6, abs_tol=1e-8)
