"""Every query that has expected-result SQL returns the same rows as it, on the
regular tables and on the odd copy (NULLs, repeats, repeated keys)."""

import pytest

from tests.compare import diff, duck
from tests.conftest import data_dir
from tickbar.plans import history, jobs, outcomes, predictions, streams, topic, trades

CASES = {
    "scan_bars": (history.scan_bars, history.SCAN_BARS_SQL),
    "normalize_bars": (history.normalize_bars, history.NORMALIZE_BARS_SQL),
    "drop_incomplete": (history.drop_incomplete, history.DROP_INCOMPLETE_SQL),
    "label_next_close": (history.label_next_close, history.LABEL_NEXT_CLOSE_SQL),
    "chronological_split": (history.chronological_split, history.CHRONOLOGICAL_SPLIT_SQL),
    "latest_bar": (history.latest_bar, history.LATEST_BAR_SQL),
    "bars_5min_from_history": (history.bars_5min_from_history, history.BARS_5MIN_FROM_HISTORY_SQL),
    "bar_history_revisions": (history.bar_history_revisions, history.BAR_HISTORY_REVISIONS_SQL),
    "dedupe_trades": (trades.dedupe_trades, trades.DEDUPE_TRADES_SQL),
    "block_trades": (trades.block_trades, trades.BLOCK_TRADES_SQL),
    "minute_bars": (trades.trades_to_minute_bars, trades.TRADES_TO_MINUTE_BARS_SQL),
    "minute_bars_job": (jobs.trades_to_bars_job, trades.TRADES_TO_MINUTE_BARS_SQL),
    "minute_bars_stream": (streams.stream_trades_to_bars, trades.TRADES_TO_MINUTE_BARS_SQL),
    "hourly_bars": (trades.trades_to_hourly_bars, trades.TRADES_TO_HOURLY_BARS_SQL),
    "suspect_trades": (trades.suspect_trades, trades.SUSPECT_TRADES_SQL),
    "late_trade_report": (trades.late_trade_report, trades.LATE_TRADE_REPORT_SQL),
    "preview_latest_trades": (trades.preview_latest_trades, trades.PREVIEW_LATEST_TRADES_SQL),
    "table_row_counts": (trades.table_row_counts, trades.TABLE_ROW_COUNTS_SQL),
    "decode_bar_messages": (topic.decode_bar_messages, topic.DECODE_BAR_MESSAGES_SQL),
    "decode_bars_32bit": (topic.decode_bars_32bit, topic.DECODE_BARS_32BIT_SQL),
    "settle_predictions_job": (outcomes.settle_predictions_job, outcomes.SETTLE_PREDICTIONS_SQL),
    "repair_history_job": (outcomes.repair_history_job, outcomes.REPAIR_HISTORY_SQL),
    "message_duplicate_report": (topic.message_duplicate_report, topic.MESSAGE_DUPLICATE_REPORT_SQL),
    "message_lag_report": (topic.message_lag_report, topic.MESSAGE_LAG_REPORT_SQL),
    "bar_message_reconcile": (topic.bar_message_reconcile, topic.BAR_MESSAGE_RECONCILE_SQL),
    "unmodelled_symbols": (topic.unmodelled_symbols, topic.UNMODELLED_SYMBOLS_SQL),
    "read_predictions": (predictions.read_predictions, predictions.READ_PREDICTIONS_SQL),
    "latest_timestamp": (predictions.latest_timestamp, predictions.LATEST_TIMESTAMP_SQL),
    "trailing_window": (predictions.trailing_window, predictions.TRAILING_WINDOW_SQL),
    "frame_row_counts": (predictions.frame_row_counts, predictions.FRAME_ROW_COUNTS_SQL),
    "candlestick_series": (predictions.candlestick_series, predictions.CANDLESTICK_SERIES_SQL),
    "sort_by_time": (predictions.sort_by_time, predictions.SORT_BY_TIME_SQL),
    "latest_insight": (predictions.latest_insight, predictions.LATEST_INSIGHT_SQL),
    "insight_text": (predictions.insight_text, predictions.INSIGHT_TEXT_SQL),
    "prediction_error_by_symbol": (predictions.prediction_error_by_symbol, predictions.PREDICTION_ERROR_BY_SYMBOL_SQL),
    "direction_hit_rate": (predictions.direction_hit_rate, predictions.DIRECTION_HIT_RATE_SQL),
    "daily_error_report": (predictions.daily_error_report, predictions.DAILY_ERROR_REPORT_SQL),
    "adhoc_filter": (predictions.adhoc_filter, predictions.ADHOC_FILTER_SQL),
    "adhoc_derive": (predictions.adhoc_derive, predictions.ADHOC_DERIVE_SQL),
    "adhoc_summary": (predictions.adhoc_summary, predictions.ADHOC_SUMMARY_SQL),
    "adhoc_group": (predictions.adhoc_group, predictions.ADHOC_GROUP_SQL),
    "adhoc_time_rollup": (predictions.adhoc_time_rollup, predictions.ADHOC_TIME_ROLLUP_SQL),
    "adhoc_frequencies": (predictions.adhoc_frequencies, predictions.ADHOC_FREQUENCIES_SQL),
    "error_histogram": (predictions.error_histogram, predictions.ERROR_HISTOGRAM_SQL),
    "adhoc_top_k": (predictions.adhoc_top_k, predictions.ADHOC_TOP_K_SQL),
    "market_overview": (predictions.market_overview, predictions.MARKET_OVERVIEW_SQL),
    "strategy_backtest": (predictions.strategy_backtest, predictions.STRATEGY_BACKTEST_SQL),
    "adhoc_window": (predictions.adhoc_window, predictions.ADHOC_WINDOW_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, scratch, name, sf):
    query, sql = CASES[name]
    folder = data_dir(sf)
    if name in ("minute_bars_job", "minute_bars_stream", "settle_predictions_job", "repair_history_job"):
        result = query(spark, folder, scratch)
    else:
        result = query(spark, folder)
    assert diff(result, duck(folder), sql) is None
