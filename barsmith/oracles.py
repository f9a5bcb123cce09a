"""DuckDB statements that state what each query returns, used as independent checks.

Each statement reads the market tables registered as views under their own
names and computes a query's documented result, with its default
parameters, without Spark.
"""

from barsmith.operators import markets_sql as mk
from barsmith.operators import metrics_sql as m
from barsmith.operators import periods_sql as pd
from barsmith.operators import report_sql as r
from barsmith.operators import revisions_sql as v
from barsmith.operators import staging_sql as s
from barsmith.plans import jobs_sql as j
from barsmith.sources import landing_sql as ld
from barsmith.sources import provider_sql as p

ORACLE_SQL: dict[str, str] = {
    "closing_metrics": m.CLOSING_METRICS,
    "closing_metrics_double": m.CLOSING_METRICS_DOUBLE,
    "trading_day_index": m.TRADING_DAY_INDEX,
    "close_dod_delta": m.CLOSE_DOD_DELTA,
    "close_avg_prev20": m.CLOSE_AVG_PREV20,
    "close_avg_prev50": m.CLOSE_AVG_PREV50,
    "trailing_close_average": m.TRAILING_CLOSE_AVERAGE_21,
    "previous_row_join": m.PREVIOUS_ROW_JOIN,
    "band_join_short": m.BAND_JOIN_SHORT,
    "band_join_long": m.BAND_JOIN_LONG,
    "staged_duplicate_dates": m.STAGED_DUPLICATE_DATES,
    "rejected_tickers": m.REJECTED_DATES,
    "period_bars": pd.PERIOD_BARS,
    "trend_phases": pd.TREND_PHASES,
    "report_audit": r.REPORT_AUDIT,
    "bar_revisions": v.BAR_REVISIONS,
    "mart_revisions": v.MART_REVISIONS,
    "refetch_plan": v.REFETCH_PLAN,
    "exchange_index": mk.EXCHANGE_INDEX,
    "price_peers": mk.PRICE_PEERS,
    "report_interval_filter": r.MART_IN_REPORT_RANGE,
    "report_sort": r.MART_SORTED,
    "mart_extract": r.MART_EXTRACT,
    "report_range_clear": r.REPORT_RANGE_CLEARED,
    "interval_filter": s.RAW_IN_INTERVAL,
    "stage_prices": s.STAGED_INTERVAL,
    "round_prices": s.RAW_PRICES_IN_CENTS,
    "parse_trade_date": s.DATE_TEXTS,
    "drop_overlap": s.STAGED_OUTSIDE_INTERVAL,
    "landing_csv_read": ld.LOADED_FILE_ROWS,
    "landing_batch_validation": ld.FILE_VALIDATION,
    "raw_range_delete": ld.RAW_AFTER_RANGE_DELETE,
    "batch_snapshot": ld.BATCH_SNAPSHOTS,
    "quote_history_source": p.FETCHED_BARS,
    "normalize_provider_bars": p.NORMALIZED_BARS,
    "drop_corporate_actions": p.PROVIDER_WITHOUT_ACTIONS,
    "extract_request_plan": p.EXTRACT_PLAN,
    "lookback_window": p.LOOKBACK_RANGES,
    "batch_id": p.REQUEST_BATCH_IDS,
    "format_trade_date": p.TRADE_DATE_TEXTS,
    "raw_gap_repair": p.MISSING_BARS,
    "landing_rejections": ld.REJECTED_FILES,
    "stage_interval": j.STAGED_AFTER_INTERVAL_RUN,
    "staging_append": j.STAGED_AFTER_APPEND_RUN,
    "build_mart": j.MART_AFTER_BUILD,
    "interval_backfill": j.MART_AFTER_BUILD,
    "raw_append": j.RAW_AFTER_APPEND_RUN,
    "raw_range_replace": j.RAW_AFTER_REPLAY,
    "rebuild_from_landing": j.MART_AFTER_REBUILD_FROM_LANDING,
    "ingest_quotes": j.RAW_AFTER_INGEST,
    "report_write": j.REPORT_WRITTEN,
    "report_refresh": j.REPORT_REFRESHED,
    "daily_run": j.REPORT_AFTER_DAILY_RUN,
    "landing_stream_refresh": j.RAW_AFTER_REPLAY,
    "landing_stream_mart": j.MART_AFTER_REBUILD_FROM_LANDING,
}
