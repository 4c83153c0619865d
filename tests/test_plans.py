"""Physical plans keep the work distributed, pushed down and inside the JVM."""

import pytest

from skytrack.plans import analytics, messages

JOBS = [
    analytics.fleet_latest_positions, analytics.fleet_current_status, analytics.dateline_crossings,
    analytics.daily_dateline_crossings, analytics.health_report, analytics.fleet_health_report,
    analytics.hourly_rollup, analytics.region_lookup, analytics.fleet_recent_positions, analytics.feed_gaps,
    analytics.equator_crossing_period, messages.decode_messages, messages.ingest_reconciliation,
    messages.dedup_positions,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_time_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(analytics.trailing_window(spark, sf0001, as_of=1_756_000_000, seconds=60))
    assert "PushedFilters: [IsNotNull(ts_unix), GreaterThan(ts_unix,1755999940)]" in text


def test_projection_prunes_columns(spark, sf0001):
    text = plan_text(analytics.hour_label(spark, sf0001))
    assert "ReadSchema: struct<record_id:string,ts_unix:bigint>" in text


@pytest.mark.parametrize("job", [analytics.dateline_crossings, analytics.feed_gaps, analytics.fleet_recent_positions,
                                 analytics.fleet_latest_positions, messages.dedup_positions],
                         ids=lambda j: j.__name__)
def test_no_single_partition_exchange_over_the_table(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    assert "SinglePartition" not in text


def test_per_object_top_n_is_cut_before_the_shuffle(spark, sf0001):
    text = plan_text(analytics.fleet_recent_positions(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_previous_fix_reuses_one_shuffle_of_the_rows(spark, sf0001):
    df = analytics.dateline_crossings(spark, sf0001)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [analytics.health_report, analytics.fleet_health_report, analytics.current_status,
                                 analytics.fleet_current_status], ids=lambda j: j.__name__)
def test_reports_read_the_positions_table_once(spark, sf0001, job):
    text = plan_text(job(spark, sf0001, as_of=1_756_000_000) if "health" in job.__name__ else job(spark, sf0001))
    assert text.count("positions.parquet") == 1
