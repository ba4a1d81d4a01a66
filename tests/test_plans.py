"""Physical plans: pushed filters, one exchange per aggregation, no Python in the plans."""

import contextlib
import io
import os

import pytest

from tradeflow.plans import feed, reports, rollups, trades

AS_OF = "2025-02-07T12:30:00Z"


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_report_range_reaches_the_scan(spark, sf):
    text = plan(reports.hourly_report_job(spark, sf, as_of=AS_OF))
    assert "GreaterThanOrEqual(hour,2025-02-07T06)" in text and "LessThan(hour,2025-02-07T12)" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_log_report_pushes_the_range_into_the_log_scan(spark, sf):
    text = plan(reports.log_to_report_job(spark, sf, as_of=AS_OF))
    assert "GreaterThanOrEqual(timestamp,2025-02-07T06)" in text and "LessThan(timestamp,2025-02-07T12)" in text


def test_rollup_is_one_partial_and_final_aggregation(spark, sf):
    from tradeflow.operators.rollup import hourly_rollup
    from tradeflow.sources.tables import read_table

    text = plan(hourly_rollup(read_table(spark, sf, "trade_log")))
    assert text.count("hashpartitioning(") == 1
    assert "partial_count" in text and "partial_sum" in text


def test_scans_read_only_needed_columns(spark, sf):
    text = plan(reports.log_to_report_job(spark, sf, as_of=AS_OF))
    assert "ReadSchema: struct<timestamp:string,symbol:string,size:int>" in text


@pytest.mark.parametrize(
    "job",
    [
        lambda s, d: reports.feed_to_report_job(s, d, as_of=AS_OF),
        lambda s, d: reports.topic_to_report_job(s, d, as_of=AS_OF),
        feed.frame_payload_counts_job,
        trades.key_collision_report_job,
        trades.late_trade_audit_job,
        rollups.rollup_gap_job,
        reports.subscription_symbols_job,
    ],
)
def test_no_python_workers(spark, sf, job):
    text = plan(job(spark, sf))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in text


def test_gap_check_shuffles_once(spark, sf):
    text = plan(rollups.rollup_gap_job(spark, sf))
    assert text.count("hashpartitioning(") == 1
    assert "Join" not in text


def test_latest_per_key_limits_groups_before_the_shuffle(spark, sf):
    from tradeflow.operators.trades import latest_per_key
    from tradeflow.sources.tables import read_table

    text = plan(latest_per_key(read_table(spark, sf, "trade_log"), ["written_at"]))
    limit_at = text.index("WindowGroupLimit")
    exchange_at = text.index("Exchange")
    assert text.count("WindowGroupLimit") >= 2 and limit_at < exchange_at


def test_store_reads_prune_partitions(spark, scratch):
    from tradeflow.sources.rollup_store import scan_rollup, write_rollup

    rows = spark.createDataFrame([("AAA", "2025-02-05T01", 1, 1), ("AAA", "2025-02-06T01", 1, 1)], "symbol string, hour string, num_transactions bigint, total_volume bigint")
    write_rollup(rows, scratch + "/rollup", "overwrite")
    text = plan(scan_rollup(spark, scratch + "/rollup", days=["2025-02-06"]))
    assert "PartitionFilters: [isnotnull(day" in text and "2025-02-06" in text


def test_frames_are_parsed_once(spark, sf):
    text = plan(feed.frame_payload_counts_job(spark, sf))
    assert text.count("parseJson") == 1
    from tradeflow.operators.frames import explode_entries
    from tradeflow.sources.tables import read_table

    assert plan(explode_entries(read_table(spark, sf, "feed_frames"))).count("parseJson") == 1


@pytest.mark.parametrize(
    "name",
    [
        "frames_source_job", "payload_frames_job", "flatten_trade_job", "conform_storage_job", "trailing_range_job",
        "completed_hours_job", "report_columns_job", "row_count_job", "hourly_rollup_job", "latest_per_key_job",
        "parse_frame_job", "explode_trades_job", "encode_trade_job", "decode_value_job", "parse_trade_job",
        "hour_key_job", "trailing_bounds_job", "report_bounds_job",
    ],
)
def test_single_steps_stay_in_the_jvm(spark, sf, name):
    from tradeflow.plans import steps

    text = plan(getattr(steps, name)(spark, sf))
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert op not in text


def test_report_jobs_stay_in_the_jvm(spark, sf):
    jobs = [
        reports.hourly_report_job, reports.hourly_report_all_configs_job, reports.log_to_report_job,
        reports.subscribed_trades_job, reports.table_preview_job, trades.adhoc_trade_query_job,
        trades.hourly_vwap_report_job, feed.message_repeat_report_job, reports.subscription_config_check_job,
    ]
    for job in jobs:
        text = plan(job(spark, sf))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__
