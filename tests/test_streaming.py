"""Tests for streaming job guarantees across micro-batches, restarts and out-of-order data."""

from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from hitledger.functions.clock import DAY, HOUR
from hitledger.functions.requests import MAX_BYTES
from hitledger.plans import live
from hitledger.sources.folders import Folder
from hitledger.sources.tables import read_history, read_table
from hitledger.streaming.alerts import (
    ErrorRecovery,
    NewlyBrokenEndpoints,
    NotFoundAlerts,
)
from hitledger.streaming.feed import Feed
from hitledger.streaming.ingest import CleanRequests, FeedHealth
from hitledger.streaming.traffic import (
    DailyRequestsPerHost,
    HostSessions,
    StatusWindows,
    TopEndpoints,
)
from tests import tables
from tests.compare import assert_matches_sql, to_rows
from tests.tables import NOON, make_log_line, make_message


def time_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Append messages to the feed as one batch, then run a new job instance until it catches up."""

    def run_batch(job_type, *messages, max_disorder=0):
        feed = Feed(str(tmp_path / "feed"), max_disorder)
        tables.make_df(spark, "log_feed", list(messages)).write.mode("append").parquet(
            feed.folder
        )
        job = job_type(feed, store)
        job.catch_up()
        return job

    return run_batch


def message_ids(df):
    return sorted(row.message_id for row in df.collect())


def test_deduplicates_out_of_order_messages(deliver, store):
    recent = make_message(1, 9 * DAY, make_log_line())
    old = make_message(2, 0, make_log_line())
    malformed = make_message(3, 5, None)
    deliver(CleanRequests, recent, recent, max_disorder=None)
    deliver(CleanRequests, malformed, recent, max_disorder=None)
    job = deliver(CleanRequests, old, malformed, max_disorder=None)
    assert message_ids(job.result()) == [1, 2]
    assert message_ids(store.read(job.QUARANTINE)) == [3]


def test_duplicate_counts_as_resent_after_dedup_state_expires(deliver):
    original = make_message(1, 10, make_log_line())
    deliver(FeedHealth, original, make_message(2, DAY, None))
    deliver(FeedHealth, make_message(3, DAY, None))
    job = deliver(FeedHealth, original, make_message(4, DAY, make_log_line()))
    assert sorted(to_rows(job.result())) == [
        (time_after_noon(0), "web01", 1, 1, 0, 0, 10),
        (time_after_noon(DAY), "web01", 3, 0, 2, 1, DAY),
    ]


@pytest.mark.parametrize("published", [False, True])
def test_crash_before_or_after_commit_preserves_exactly_once_output(
    deliver, store, published
):
    original_create_text = Folder.create_text

    def simulate_crash(*args):
        if published:
            original_create_text(*args)
        raise InterruptedError

    with mock.patch.object(Folder, "create_text", simulate_crash), pytest.raises(
        StreamingQueryException
    ):
        deliver(
            StatusWindows,
            make_message(1, 0, make_log_line()),
            make_message(2, 1, make_log_line(time=-DAY)),
        )
    job = deliver(
        StatusWindows,
        make_message(3, 9, make_log_line(time=299)),
        make_message(4, 9, make_log_line(time=None)),
    )
    assert to_rows(job.result()) == [(time_after_noon(0), 200, 2, 200)]
    assert message_ids(store.read(job.SET_ASIDE)) == [2, 4]


def test_late_request_is_counted_after_future_dated_requests(deliver):
    deliver(StatusWindows, make_message(1, HOUR, make_log_line(time=2 * HOUR)))
    deliver(StatusWindows, make_message(2, HOUR, make_log_line(time=2 * HOUR)))
    job = deliver(StatusWindows, make_message(3, HOUR, make_log_line(time=0)))
    assert sorted(to_rows(job.result())) == [
        (time_after_noon(0), 200, 1, 100),
        (time_after_noon(2 * HOUR), 200, 2, 200),
    ]


def test_alert_is_emitted_immediately_then_updated_in_place(deliver):
    not_found_messages = [
        make_message(n, 300, make_log_line(status=404, time=n)) for n in range(6)
    ]
    assert deliver(NotFoundAlerts, *not_found_messages[:5]).result().count() == 2
    alerts = sorted(to_rows(deliver(NotFoundAlerts, *not_found_messages[3:]).result()))
    assert alerts == [
        (time_after_noon(start), "h.example", 6, time_after_noon(0), time_after_noon(5))
        for start in (-300, 0)
    ]


def test_late_data_updates_earlier_daily_aggregate(deliver):
    deliver(
        DailyRequestsPerHost,
        make_message(1, 0, make_log_line()),
        make_message(2, 30 * DAY, None),
    )
    late_messages = [
        make_message(3, 31 * DAY, make_log_line(status=404)),
        make_message(4, 31 * DAY, make_log_line(host="b.org")),
    ]
    assert to_rows(deliver(DailyRequestsPerHost, *late_messages).result()) == [
        (NOON.date(), 3, 2, 1.5, 1)
    ]


def test_endpoint_enters_ranking_with_cumulative_count(deliver):
    deliver(
        TopEndpoints,
        *(make_message(n, 0, make_log_line(endpoint=f"/{n:02d}")) for n in range(25)),
    )
    ranking = sorted(
        to_rows(
            deliver(
                TopEndpoints, make_message(99, 1, make_log_line(endpoint="/24"))
            ).result()
        )
    )
    assert ranking == [
        ("all", 1, "/24", 2),
        *(("all", n + 2, f"/{n:02d}", 1) for n in range(19)),
    ]


def test_out_of_order_request_merges_two_open_sessions(deliver, store):
    job = deliver(
        HostSessions,
        make_message(1, 0, make_log_line(time=0)),
        make_message(2, 5400, make_log_line(time=3600)),
    )
    assert (store.read(job.OPEN).count(), store.read(job.FINISHED).count()) == (2, 0)
    deliver(
        HostSessions,
        make_message(3, 5400, make_log_line(time=1800)),
        make_message(4, DAY, make_log_line(time=DAY)),
    )
    assert to_rows(store.read(job.FINISHED)) == [
        ("h.example", time_after_noon(0), time_after_noon(3600), 3, 0, 300)
    ]
    assert to_rows(store.read(job.OPEN)) == [
        ("h.example", time_after_noon(DAY), time_after_noon(DAY), 1, 0, 100)
    ]


def test_error_recovery_uses_earliest_retry_regardless_of_arrival_order(deliver, store):
    deliver(ErrorRecovery, make_message(1, HOUR, make_log_line(time=300)))
    job = deliver(
        ErrorRecovery, make_message(2, HOUR, make_log_line(status=503, time=0))
    )
    assert [row.recovered_at for row in store.read(job.PENDING).collect()] == [
        time_after_noon(300)
    ]
    deliver(
        ErrorRecovery,
        make_message(3, HOUR, make_log_line(time=7)),
        make_message(4, DAY, make_log_line(time=DAY)),
    )
    assert to_rows(store.read(job.SETTLED)) == [
        (2, "h.example", "/", 503, time_after_noon(0), time_after_noon(7))
    ]
    assert store.read(job.PENDING).isEmpty()
    assert store.read(job.RECENT_SUCCESSES).count() == 1


@pytest.mark.parametrize(
    "job_type", [CleanRequests, StatusWindows, HostSessions, NotFoundAlerts]
)
def test_message_behind_watermark_is_counted_or_stored_as_overdue(deliver, job_type):
    def make_not_found_messages(first_id, offset_seconds):
        return [
            make_message(
                first_id + n,
                offset_seconds,
                make_log_line(status=404, time=offset_seconds),
            )
            for n in range(5)
        ]

    deliver(job_type, *make_not_found_messages(10, 9 * DAY))
    # Spark applies the watermark one micro-batch late, so these messages are still processed.
    counted_rows = to_rows(
        deliver(job_type, *make_not_found_messages(20, 5 * DAY)).result()
    )
    job = deliver(
        job_type, *make_not_found_messages(30, DAY), *make_not_found_messages(30, DAY)
    )
    assert any(time_after_noon(5 * DAY) in row for row in counted_rows)
    assert sorted(to_rows(job.result())) == sorted(counted_rows)
    overdue_messages = [
        row.asDict()
        for row in job.store.read(job.OVERDUE).orderBy("message_id").collect()
    ]
    assert overdue_messages == make_not_found_messages(30, DAY)


def test_accepts_message_shipped_before_unix_epoch(deliver):
    job = deliver(CleanRequests, make_message(1, -60 * 365 * DAY, make_log_line()))
    assert message_ids(job.result()) == [1]


def test_stream_handles_extreme_size_without_overflow(deliver):
    deliver(
        StatusWindows,
        make_message(1, 0, make_log_line(size=MAX_BYTES)),
        make_message(2, 0, make_log_line()),
    )
    job = deliver(StatusWindows, make_message(3, 1, make_log_line()))
    assert to_rows(job.result()) == [(time_after_noon(0), 200, 3, MAX_BYTES)]


def test_closed_alerts_are_not_rewritten(deliver, store):
    def make_not_found_messages(day):
        return [
            make_message(
                9 * day + n, day * DAY, make_log_line(status=404, time=day * DAY)
            )
            for n in range(5)
        ]

    job = deliver(
        NotFoundAlerts, *make_not_found_messages(0), *make_not_found_messages(1)
    )
    original_files = store.read(job.CLOSED).inputFiles()
    deliver(NotFoundAlerts, *make_not_found_messages(2))
    assert (store.read(job.CLOSED).count(), store.read(job.OPEN).count()) == (4, 2)
    assert set(original_files) < set(store.read(job.CLOSED).inputFiles())


@pytest.mark.parametrize("cut", ["message_id", "2 - dayofmonth(shipped_at) DIV 3 % 3"])
@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (CleanRequests, live.STREAM_CLEAN_REQUESTS_SQL),
        (FeedHealth, live.STREAM_FEED_HEALTH_SQL),
        (DailyRequestsPerHost, live.STREAM_DAILY_REQUESTS_PER_HOST_SQL),
        (TopEndpoints, live.STREAM_TOP_ENDPOINTS_SQL),
        (NewlyBrokenEndpoints, live.STREAM_NEWLY_BROKEN_ENDPOINTS_SQL),
    ],
    ids=["requests", "health", "daily", "endpoints", "broken"],
)
def test_out_of_order_batches_match_reference_sql(spark, data_dirs, job_type, sql, cut):
    data_dir = data_dirs["sf0.01"]
    job_kwargs = (
        {"history": read_history(spark, data_dir)}
        if job_type is NewlyBrokenEndpoints
        else {}
    )
    result_df = job_type.replay(
        read_table(spark, data_dir, "log_feed"), 3, expr(cut), **job_kwargs
    )
    assert_matches_sql(result_df, sql, data_dir)


def test_windowed_job_requires_max_disorder(deliver):
    with pytest.raises(ValueError, match="max_disorder"):
        deliver(NotFoundAlerts, make_message(1, 0, make_log_line()), max_disorder=None)


def test_running_job_picks_up_new_files(spark, deliver):
    job = deliver(CleanRequests, make_message(1, 0, make_log_line()))
    query = job.start(every="100 milliseconds")
    try:
        new_messages_df = tables.make_df(
            spark, "log_feed", [make_message(2, 1, make_log_line())]
        )
        new_messages_df.write.mode("append").parquet(job.feed.folder)
        query.processAllAvailable()
    finally:
        query.stop()
    assert message_ids(job.result()) == [1, 2]


@pytest.mark.parametrize("batches", [1, 6])
def test_result_is_independent_of_batch_count(spark, data_dirs, batches):
    sessions_df = HostSessions.replay(
        read_table(spark, data_dirs["awkward"], "log_feed"), batches
    )
    assert_matches_sql(sessions_df, live.STREAM_HOST_SESSIONS_SQL, data_dirs["awkward"])


def test_unordered_backlog_is_processed_in_batches(spark, data_dirs, store, tmp_path):
    feed = Feed(str(tmp_path / "feed"), max_bytes_per_batch=1)
    read_table(spark, data_dirs["awkward"], "log_feed").repartition(3).write.parquet(
        feed.folder
    )
    job = FeedHealth(feed, store)
    job.catch_up()
    assert store.snapshot().manifest["version"] == 3
    assert_matches_sql(job.result(), live.STREAM_FEED_HEALTH_SQL, data_dirs["awkward"])
