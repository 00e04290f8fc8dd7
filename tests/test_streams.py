"""Test streaming jobs across deliveries, redeliveries and restarts. All messages are synthetic."""

import itertools
import os
import shutil
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows_equal,
    make_calendar_row,
    run_checks_concurrently,
    line,
    settings,
    stop_at_commit,
    write_input_tables,
    write_table,
)
from tillroll import catalog
from tillroll.plans import streams
from tillroll.sources.table import Table
from tillroll.streaming import alerts, counters, landing, matching, reorder, sessions

NOON = datetime(2025, 3, 8, 12)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

# The table that each job commits to first.
FIRST_OUTPUT_TABLES = {
    "ingest_new_line_files": "ingested_lines",
    "apply_header_changes": "header_changes_quarantine",
    "order_header_history": "header_change_log",
    "land_line_feed_stream": "landed_lines",
    "join_order_feeds_stream": "pairable_messages",
    "daily_orders_stream": "daily_orders",
    "feed_lateness_stream": "feed_lateness",
    "trending_items_stream": "window_units",
    "location_sessions_stream": "location_sessions",
    "reorder_signals_stream": "reorder_signals",
    "orders_without_lines_stream": "missing_line_alerts",
    "period_sales_stream": "period_sales",
}


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


class StreamHarness:
    """Writes input rows to an inbox directory and runs a streaming job on them."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.out = folder / "out"
        self._numbers = itertools.count()

    def run(self, job, **tables):
        for table_name, rows in tables.items():
            write_table(
                self.inbox / table_name / f"{next(self._numbers)}.parquet",
                table_name,
                rows,
            )
        return job(self.spark, str(self.inbox), str(self.out))

    def table(self, name: str):
        return Table(self.spark, str(self.out / name)).read()

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's last commit to simulate a crash just after writing the output."""
        for commits_dir in self.out.glob("checkpoints/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for file in commits_dir.glob(f"*{last_batch_id}*"):
                file.unlink()


@pytest.fixture
def live(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def make_header_message(
    message_id: int, sent_at: datetime, order_number="o1", delay=timedelta()
) -> tuple:
    return (
        message_id,
        sent_at,
        sent_at + delay,
        order_number,
        "north",
        sent_at.date().isoformat(),
    )


def make_line_message(
    message_id: int, sent_at: datetime, order_number="o1", delay=timedelta(), units=1
) -> tuple:
    return (
        message_id,
        sent_at,
        sent_at + delay,
        *line(order_number, message_id, "tea", units, units),
    )


class TestStoppedAfterACommit:
    """Test the worst-case failure: a batch is committed to a table but not to the checkpoint."""

    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("stopped")
        jobs = catalog.get_jobs()

        def check_job(name: str) -> None:
            job_args = spark, awkward_dir, str(base_dir / name), 3
            with pytest.raises(StreamingQueryException, match="Stopped"):
                jobs[name](*job_args)
            assert_matches_sql(jobs[name](*job_args), name, awkward_dir)

        with stop_at_commit(*FIRST_OUTPUT_TABLES.values(), after=True):
            return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", FIRST_OUTPUT_TABLES)
    def test_restart_causes_no_data_loss_or_duplicates(self, checks, name):
        checks[name].result()


class TestGrowingArchives:
    """Run each job on the first half of its archives, then rerun it on the full archives."""

    ORDERS = {
        "header_feed": "received_at",
        "line_feed": "received_at",
        "header_changes": "batch_no",
        "line_csv": "file_name",
    }

    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("growing")
        jobs = catalog.get_jobs()

        def check_job(name: str) -> None:
            input_dir = shutil.copytree(awkward_dir, base_dir / name / "data")
            output_dir = base_dir / name / "out"
            for table_name, order_col in cls.ORDERS.items():
                archive = pq.read_table(input_dir / f"{table_name}.parquet")
                values = sorted(set(archive[order_col].to_pylist()))
                first_half_mask = [
                    value < values[len(values) // 2]
                    for value in archive[order_col].to_pylist()
                ]
                assert any(first_half_mask)
                pq.write_table(
                    archive.filter(first_half_mask), input_dir / f"{table_name}.parquet"
                )
            run_job = partial(jobs[name], spark, str(input_dir), str(output_dir), 1)
            run_job()
            shutil.copytree(awkward_dir, input_dir, dirs_exist_ok=True)
            assert_matches_sql(run_job(), name, awkward_dir)
            output_files = set(output_dir.rglob("*"))
            assert_matches_sql(run_job(), name, awkward_dir)
            assert set(output_dir.rglob("*")) == output_files

        return run_checks_concurrently(request, check_job)

    @pytest.mark.parametrize("name", FIRST_OUTPUT_TABLES)
    def test_reruns_are_incremental_and_idempotent(self, checks, name):
        checks[name].result()


def test_each_line_message_is_written_once_to_landed_or_untimely_table(live):
    on_time = make_line_message(1, NOON)
    late = make_line_message(2, NOON - 2 * DAY, delay=2 * DAY)
    live.run(
        landing.land_line_feed,
        line_feed=[on_time, late, late, make_line_message(3, NOON + DAY)],
    )
    live.forget_last_commits()
    live.run(landing.land_line_feed, line_feed=[make_line_message(4, NOON + 30 * DAY)])
    out_of_order = [
        make_line_message(5, NOON + 30 * DAY - 60 * MINUTE),
        make_line_message(6, NOON),
    ]
    live.run(landing.land_line_feed, line_feed=[on_time, late, *out_of_order])
    landed_df = live.run(landing.land_line_feed, line_feed=[on_time, *out_of_order])
    assert_rows_equal(landed_df.select("message_id"), [(1,), (3,), (4,), (5,), (6,)])
    assert any("/received_date=2025-03-09/" in file for file in landed_df.inputFiles())
    assert_rows_equal(live.table("untimely_lines"), [late])


def test_stream_join_quarantines_late_messages_and_evicts_expired_state(live):
    job = partial(matching.join_order_feeds, max_disorder_hours=2)
    later = NOON + 9 * DAY
    headers = [make_header_message(1, NOON), make_header_message(2, later)]
    live.run(
        job,
        header_feed=headers,
        line_feed=[make_line_message(1, NOON), make_line_message(2, later)],
    )
    messages = [
        make_line_message(1, NOON),
        make_line_message(3, NOON),
        make_line_message(4, later - 60 * MINUTE),
    ]
    for _ in range(2):
        joined_df = live.run(job, line_feed=messages)
    assert_rows_equal(
        joined_df.select("line_message_id", "header_message_id"),
        [(1, 1), (2, 2), (4, 2)],
    )
    late_df = live.table("placed_lines_stragglers")
    assert_rows_equal(late_df.select("feed", "message_id"), [("line_feed", 3)])
    assert_rows_equal(
        live.table("pairable_messages").select("sent_date").distinct(),
        [("2025-03-17",)],
    )


def test_stream_leaves_session_config_unchanged(spark, live):
    original_conf = spark.conf.getAll
    live.run(counters.count_daily_orders)
    assert spark.conf.getAll == original_conf


def test_daily_counts_accept_late_data_through_next_day_despite_clock_skew(live):
    future_dated = make_header_message(2, NOON + 400 * DAY, delay=-400 * DAY)
    live.run(
        counters.count_daily_orders,
        header_feed=[make_header_message(1, NOON), future_dated],
    )
    live.run(
        counters.count_daily_orders, header_feed=[make_header_message(3, NOON + DAY)]
    )
    cutoff_delay = timedelta(hours=36)
    last_accepted = make_header_message(
        4, NOON, delay=cutoff_delay - timedelta(microseconds=1)
    )
    messages = [
        make_header_message(1, NOON),
        last_accepted,
        make_header_message(5, NOON, delay=cutoff_delay),
    ]
    counts_df = live.run(counters.count_daily_orders, header_feed=messages)
    assert_rows_equal(counts_df, [("2025-03-08", 2), ("2025-03-09", 1)])


def test_late_message_merges_two_sessions_across_midnight(live):
    midnight = datetime(2025, 3, 9)
    before = midnight - 30 * MINUTE
    after = midnight + 30 * MINUTE
    initial_headers = [make_header_message(1, before), make_header_message(2, after)]
    assert live.run(sessions.track_sessions, header_feed=initial_headers).count() == 2
    merged_df = live.run(
        sessions.track_sessions,
        header_feed=[make_header_message(3, midnight, delay=DAY)],
    )
    assert_rows_equal(merged_df, [("north", before, after, 3)])


def test_reselling_returned_units_does_not_duplicate_reorder_signal(live):
    def process_sales(first_message_id: int, *quantities: int):
        indexed_quantities = enumerate(quantities, first_message_id)
        messages = [
            make_line_message(message_id, NOON, units=units)
            for message_id, units in indexed_quantities
        ]
        return live.run(reorder.signal_reorders, line_feed=messages)

    process_sales(1, 49, 1, -30)
    assert_rows_equal(
        process_sales(4, 30, 110), [(2, "tea", 50, 1), (5, "tea", 160, 2)]
    )


def test_line_is_joined_to_header_arriving_two_days_later(live):
    live.run(
        matching.join_order_feeds, line_feed=[make_line_message(1, NOON, delay=-DAY)]
    )
    unrelated = make_header_message(8, NOON + DAY, "o8"), make_line_message(
        9, NOON + DAY, "o9"
    )
    live.run(
        matching.join_order_feeds, header_feed=[unrelated[0]], line_feed=[unrelated[1]]
    )
    live.run(matching.join_order_feeds, header_feed=[unrelated[0]])
    late_header = make_header_message(2, NOON + 60 * MINUTE, delay=DAY)
    live.run(matching.join_order_feeds, header_feed=[late_header])
    live.forget_last_commits()
    joined_df = live.run(matching.join_order_feeds)
    assert_rows_equal(
        joined_df.select("line_message_id", "header_message_id"), [(1, 2)]
    )


def test_missing_line_alert_is_finalized_only_after_allowed_lateness(live):
    job = alerts.alert_on_missing_lines
    live.run(
        job,
        header_feed=[
            make_header_message(1, NOON),
            make_header_message(2, NOON, "empty"),
        ],
    )
    assert live.table("missing_line_alerts").isEmpty()
    lines = [
        make_line_message(1, NOON, delay=DAY),
        make_line_message(2, NOON + 5 * DAY, "stray"),
    ]
    all_alerts_df = live.run(
        job,
        header_feed=[make_header_message(3, NOON + 5 * DAY, "new")],
        line_feed=lines,
    )
    assert_rows_equal(
        live.table("missing_line_alerts").select("order_number"), [("empty",)]
    )
    assert_rows_equal(all_alerts_df.select("order_number"), [("empty",), ("new",)])


def test_reused_order_number_does_not_cause_join_explosion(spark, tmp_path):
    count = 40_000
    timestamps = [NOON + timedelta(milliseconds=offset) for offset in range(count)]
    lines = [make_line_message(*message) for message in enumerate(timestamps)]
    input_dir = write_input_tables(
        tmp_path,
        header_feed=[
            make_header_message(*message)
            for message in enumerate([*timestamps, NOON + DAY])
        ],
        line_feed=lines + lines[:1] * count,
        calendar_days=[make_calendar_row(NOON.date())],
    )
    with settings(spark, LARGE_DATA_CONF):
        totals_df = streams.period_sales_stream(spark, input_dir)
        unmatched_df = streams.orders_without_lines_stream(spark, input_dir)
    assert_rows_equal(
        totals_df, [("north", 202503, 1, count**2, count**2, float(count**2))]
    )
    assert_rows_equal(unmatched_df.select("message_id"), [(count,)])


def make_header_change(
    change_id: int, hour: int, location: str, cancelled: bool = False
) -> tuple:
    return (
        change_id,
        change_id,
        datetime(2025, 1, 2, hour),
        cancelled,
        "o1",
        location,
        "2024-1-1",
    )


def test_only_newer_change_restores_cancelled_order(live):
    job = landing.follow_header_changes
    live.run(job, header_changes=[make_header_change(1, 10, "north", cancelled=True)])
    assert live.run(job, header_changes=[make_header_change(2, 9, "south")]).isEmpty()
    restored_df = live.run(job, header_changes=[make_header_change(3, 10, "west")])
    assert_rows_equal(restored_df, [("o1", "west", "2024-1-1", 3)])


def test_late_change_splits_version_and_turns_noop_change_into_new_version(live):
    initial_changes = [
        make_header_change(1, 8, "north"),
        make_header_change(2, 12, "north"),
    ]
    assert (
        live.run(landing.keep_header_history, header_changes=initial_changes).count()
        == 1
    )
    history_df = live.run(
        landing.keep_header_history,
        header_changes=[*initial_changes, make_header_change(3, 10, "south")],
    )
    assert_rows_equal(
        history_df.selectExpr(
            "change_id", "version_no", "hour(valid_from)", "hour(valid_to)"
        ),
        [(1, 1, 8, 10), (3, 2, 10, 12), (2, 3, 12, None)],
    )


def test_text_files_are_ingested_once_despite_redelivery_backdating_or_extreme_amounts(
    spark, live
):
    def write_and_ingest(modified_at: datetime, **files: str):
        folder = live.inbox / "line_csv" / modified_at.date().isoformat()
        folder.mkdir(parents=True)
        for stem, text in files.items():
            (folder / f"{stem}.csv").write_text(text)
            os.utime(
                folder / f"{stem}.csv",
                (modified_at.timestamp(), modified_at.timestamp()),
            )
        return landing.ingest_line_files(
            spark, str(live.inbox), str(live.out), plain_text=True
        )

    first_csv = "o1,1,tea,1,2.5,2.5\n\nbroken\n"
    write_and_ingest(NOON, a=first_csv)
    ledger_df = write_and_ingest(NOON - 90 * DAY, a=first_csv, b="o2,1,tea,1,1,1e300")
    assert_rows_equal(ledger_df, [("a.csv", 1, 1, 1, 2.5), ("b.csv", 0, 1, 0, 1e300)])
    assert_rows_equal(
        live.table("ingested_lines").select("order_number"), [("o1",), ("o2",)]
    )
    expected_quarantined = [("line_csv", "a.csv", 3, "broken", "field_count")]
    assert_rows_equal(live.table("ingested_lines_quarantine"), expected_quarantined)
