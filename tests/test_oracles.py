"""Batch jobs against the reference SQL, run by DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duck
from tradeflow.functions.timekeys import as_utc, hours_between, report_bounds_text, trailing_bounds_text
from tradeflow.plans import feed, reports, rollups, steps, trades
from tradeflow.plans import reference_sql as R

AS_OF = "2025-02-07T12:30:00Z"
LO, HI = report_bounds_text(AS_OF)
TLO, THI = trailing_bounds_text(AS_OF)
RLO, RHI = trailing_bounds_text(AS_OF, floor_lower=True)
REPLACED = ", ".join(f"'{h}'" for h in hours_between(as_utc(RLO), as_utc(AS_OF)))

CASES = {
    "six_hour_report": (lambda s, d: reports.hourly_report_job(s, d, as_of=AS_OF), R.SIX_HOUR_REPORT_SQL.format(lo=LO, hi=HI, config_id=1)),
    "six_hour_report_config_2": (lambda s, d: reports.hourly_report_job(s, d, as_of=AS_OF, config_id=2), R.SIX_HOUR_REPORT_SQL.format(lo=LO, hi=HI, config_id=2)),
    "with_hour": (lambda s, d: reports.hourly_report_with_hour_job(s, d, as_of=AS_OF), R.SIX_HOUR_REPORT_WITH_HOUR_SQL.format(lo=LO, hi=HI, config_id=1)),
    "all_configs": (lambda s, d: reports.hourly_report_all_configs_job(s, d, as_of=AS_OF), R.SIX_HOUR_REPORT_ALL_CONFIGS_SQL.format(lo=LO, hi=HI)),
    "log_report": (lambda s, d: reports.log_to_report_job(s, d, as_of=AS_OF), R.LOG_SIX_HOUR_REPORT_SQL.format(lo=LO, hi=HI, config_id=1)),
    "subscribed": (lambda s, d: reports.subscribed_trades_job(s, d), R.SUBSCRIBED_TRADES_SQL.format(config_id=1)),
    "symbols": (reports.subscription_symbols_job, R.SUBSCRIPTION_SYMBOLS_SQL),
    "preview": (reports.table_preview_job, R.FIRST_ROLLUP_DOCS_SQL),
    "backfill": (rollups.backfill_rollup_job, R.HOURLY_ROLLUP_SQL),
    "gaps": (rollups.rollup_gap_job, R.ROLLUP_GAPS_SQL),
    "collisions": (trades.key_collision_report_job, R.KEY_COLLISIONS_SQL),
    "late": (trades.late_trade_audit_job, R.LATE_TRADES_SQL),
    "conform": (trades.trade_conform_job, R.CONFORMED_TRADES_SQL),
    "rebuild": (trades.keyed_table_rebuild_job, R.KEYED_REBUILD_SQL),
    "merge": (trades.keyed_merge_batch_job, R.KEYED_MERGE_SQL),
    "append": (lambda s, d: rollups.trailing_rollup_job(s, d, as_of=AS_OF), R.TRAILING_ROLLUP_APPEND_SQL.format(lo=TLO, hi=THI)),
    "refresh": (lambda s, d: rollups.refresh_rollup_job(s, d, as_of=AS_OF), R.ROLLUP_REPLACE_HOURS_SQL.format(lo=RLO, hi=RHI, hours=REPLACED)),
    "catchup": (rollups.catchup_rollup_job, R.ROLLUP_CATCHUP_SQL.format(start="2025-02-05T00", end="2025-02-07T00")),
    "frame_counts": (feed.frame_payload_counts_job, R.FRAME_ENTRY_COUNTS_SQL),
    "repeats": (feed.message_repeat_report_job, R.REPEATED_MESSAGES_SQL),
    "spellings": (lambda s, d: reports.symbol_normalisation_report_job(s, d), R.SYMBOL_SPELLINGS_SQL.format(config_id=1)),
    "spellings_config_3": (lambda s, d: reports.symbol_normalisation_report_job(s, d, config_id=3), R.SYMBOL_SPELLINGS_SQL.format(config_id=3)),
    "vwap": (lambda s, d: trades.hourly_vwap_report_job(s, d, as_of=AS_OF), R.HOURLY_VWAP_SQL.format(lo=LO, hi=HI, config_id=1)),
    "frames": (steps.frames_source_job, R.LANDED_FRAMES_SQL),
    "rollup_scan": (steps.rollup_scan_job, R.STORED_ROLLUP_SQL),
    "append_twice": (lambda s, d: steps.rollup_append_job(s, d, as_of=AS_OF), R.SIX_HOURS_APPENDED_TWICE_SQL.format(lo=LO, hi=HI)),
    "payload": (steps.payload_frames_job, R.FRAMES_WITH_DATA_SQL),
    "conform_only": (steps.conform_storage_job, R.CONFORMED_TRADES_SQL),
    "trailing": (lambda s, d: steps.trailing_range_job(s, d, as_of=AS_OF), R.TRAILING_TRADES_SQL.format(lo=TLO, hi=THI)),
    "trailing_count": (lambda s, d: steps.row_count_job(s, d, as_of=AS_OF), R.TRAILING_COUNT_SQL.format(lo=TLO, hi=THI)),
    "completed": (lambda s, d: steps.completed_hours_job(s, d, as_of=AS_OF), R.COMPLETED_HOUR_DOCS_SQL.format(lo=LO, hi=HI)),
    "report_rows": (steps.report_columns_job, R.STORED_REPORT_ROWS_SQL),
    "skip_empty": (steps.skip_if_empty_job, R.STORED_ROLLUP_SQL),
    "rollup": (steps.hourly_rollup_job, R.HOURLY_ROLLUP_SQL),
    "latest": (steps.latest_per_key_job, R.LAST_WRITTEN_PER_TIMESTAMP_SQL),
    "frame_sizes": (steps.parse_frame_job, R.NONEMPTY_FRAME_SIZES_SQL),
    "hour_keys": (steps.hour_key_job, R.HOUR_KEYS_SQL),
    "trailing_bounds": (steps.trailing_bounds_job, R.TRAILING_BOUNDS_SQL),
    "report_bounds": (steps.report_bounds_job, R.REPORT_BOUNDS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, con, case):
    job, sql = CASES[case]
    assert_same_rows(job(spark, data_dir), con, sql)


def test_refresh_twice_is_the_same(spark, data_dir):
    once = rollups.refresh_rollup_job(spark, data_dir, as_of=AS_OF)
    from collections import Counter

    first = Counter(map(tuple, once.collect()))
    assert first == Counter(map(tuple, rollups.refresh_rollup_job(spark, data_dir, as_of=AS_OF).collect()))


def test_backfill_counts_add_up(spark, data_dir):
    from pyspark.sql import functions as F

    from tradeflow.sources.tables import read_table

    total = rollups.backfill_rollup_job(spark, data_dir).agg(F.sum("num_transactions")).first()[0]
    assert total == read_table(spark, data_dir, "trade_log").count()
