"""Tests for streaming jobs: boundary conditions, restarts and recovery from mid-batch crashes."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import (
    FALLING_CLOSES,
    MONDAY_MS,
    RISING_CLOSES,
    channels,
    list_parquet_files,
    append_parquet_file,
    make_poll,
    make_candles,
    values,
)
from tests.stopping import stopped_at_write
from wickline.operators import pieces, rolling, running
from wickline.operators.frames import empty
from wickline.schemas import CANDLE_UPDATES_SCHEMA, EXCHANGE_POLLS_SCHEMA, TICKS_SCHEMA
from wickline.session import session_setting
from wickline.settings import DAY_MS, MINUTE_MS
from wickline.streaming.backlog import ArrivalOrderRunner
from wickline.streaming.live_rsi import BAR_STATE_SCHEMA, compute_revised_bar_rsi
from wickline.streaming.polls import FetchOutageJob, LiveTrackerJob
from wickline.streaming.revisions import LiveRsiJob, RevisionAlertJob
from wickline.streaming.runtime import read_landing_stream
from wickline.streaming.ticks import ClosedBarJob, TickAlertJob


@pytest.fixture
def home(tmp_path) -> str:
    return str(tmp_path / "home")


@pytest.fixture
def deliver(spark, tmp_path):
    def append_and_run(job, schema, rows):
        append_parquet_file(tmp_path / "landing", schema, rows)
        job.run_available(read_landing_stream(spark, str(tmp_path / "landing"), schema))

    return append_and_run


def make_tick(seq: int, offset_ms: int, price: float | None, delay_ms: int = 0) -> dict:
    trade_ms = MONDAY_MS + offset_ms
    return {
        "seq": seq,
        "pair": "A/B",
        "trade_ms": trade_ms,
        "price": price,
        "received_ms": trade_ms + delay_ms,
    }


def test_bar_is_emitted_only_after_allowed_lateness_expires(spark, home, deliver):
    job = ClosedBarJob(spark, home)
    deliver(
        job,
        TICKS_SCHEMA,
        [
            make_tick(2, 5, 2.0),
            make_tick(1, 5, 1.0),
            make_tick(3, 6, None),
            make_tick(4, 11 * MINUTE_MS - 2, 9.0),
        ],
    )
    assert job.bars().isEmpty()
    on_time_tick = make_tick(5, 59_999, 3.0, 599_999)
    late_tick = make_tick(6, 59_999, 4.0, 600_000)
    deliver(
        job,
        TICKS_SCHEMA,
        [
            make_tick(2, 5, 2.0),
            on_time_tick,
            late_tick,
            make_tick(7, 11 * MINUTE_MS, 9.0),
        ],
    )
    assert job.bars().collect() == [("A/B", MONDAY_MS, 1.0, 3.0, 1.0, 3.0, 0.0, 3)]
    assert values(job.refused_ticks(), "reason", order="seq") == ["bad_price", "late"]


def test_outage_spans_restarts_until_session_gap_is_exceeded(spark, home, deliver):
    def make_failed_poll(poll_id, offset_ms):
        return make_poll(
            poll_id,
            "A/B",
            None,
            fetched_ms=MONDAY_MS + offset_ms,
            error_text=f"error {poll_id}",
        )

    job = FetchOutageJob(spark, home)
    gap_ms = 30 * MINUTE_MS
    assert job.ongoing().isEmpty()
    deliver(
        job,
        EXCHANGE_POLLS_SCHEMA,
        [
            make_failed_poll(1, 0),
            make_failed_poll(2, gap_ms),
            make_poll(3, "A/B", [], fetched_ms=MONDAY_MS + gap_ms),
        ],
    )
    deliver(
        job,
        EXCHANGE_POLLS_SCHEMA,
        [
            make_failed_poll(2, gap_ms),
            make_failed_poll(4, 2 * gap_ms),
            make_failed_poll(5, 3 * gap_ms + 1),
            make_failed_poll(6, 4 * gap_ms),
        ],
    )
    message = "error al buscar informacion de A/B"
    first_outage = ("A/B", MONDAY_MS, MONDAY_MS + 2 * gap_ms, 3, "error 4", message)
    second_outage = (
        "A/B",
        MONDAY_MS + 3 * gap_ms + 1,
        MONDAY_MS + 4 * gap_ms,
        2,
        "error 6",
        message,
    )
    assert (job.closed().collect(), job.ongoing().collect()) == (
        [first_outage],
        [second_outage],
    )
    deliver(job, EXCHANGE_POLLS_SCHEMA, [make_poll(7, "C/D", RISING_CLOSES)])
    assert (sorted(job.closed().collect()), job.ongoing().collect()) == (
        [first_outage, second_outage],
        [],
    )


def test_correction_affects_only_subsequent_rsi(spark, home, deliver):
    updates = make_candles(FALLING_CLOSES[:18], revision=range(0, 180, 10))
    job = LiveRsiJob(spark, home)
    deliver(job, CANDLE_UPDATES_SCHEMA, updates[:17])
    deliver(
        job,
        CANDLE_UPDATES_SCHEMA,
        [updates[17], updates[15] | {"revision": 165, "close": 500.0}],
    )
    rsi_before, rsi_after = values(job.values(), "rsi")
    assert rsi_before == 0 and rsi_after > 40


def test_replayed_stale_update_does_not_revert_correction(spark, home, deliver):
    updates = make_candles(FALLING_CLOSES[:17], revision=range(0, 170, 10))
    job = LiveRsiJob(spark, home)
    deliver(
        job,
        CANDLE_UPDATES_SCHEMA,
        [*updates[:16], updates[15] | {"revision": 155, "close": 500.0}],
    )
    deliver(job, CANDLE_UPDATES_SCHEMA, updates[15:])
    assert values(job.values(), "close") == [500]


def test_alert_is_recorded_exactly_once_after_crash_between_outbox_and_ledger(
    spark, home, deliver
):
    candle = make_candles([1.0])[0] | {"submitted_ms": MONDAY_MS + DAY_MS}
    forming_candle = candle | {"revision": 1, "rsi": 5.0, "submitted_ms": MONDAY_MS}
    job = RevisionAlertJob(spark, home, channels(spark))
    with stopped_at_write("ledger"):
        deliver(
            job,
            CANDLE_UPDATES_SCHEMA,
            [forming_candle, candle | {"revision": 2, "rsi": 20.0}],
        )
    deliver(
        job,
        CANDLE_UPDATES_SCHEMA,
        [candle | {"revision": 3, "rsi": 10.0}, candle | {"revision": 4, "rsi": 90.0}],
    )
    assert job.raised().select("revision", "rsi").collect() == [(2, 20.0)]
    assert values(job.outbox.read(), "channel", order="channel_id") == [
        "telegram",
        "discord",
    ]


def test_late_poll_alerts_without_overwriting_newer_poll(spark, home, deliver):
    job = LiveTrackerJob(spark, home, channels(spark))
    deliver(
        job,
        EXCHANGE_POLLS_SCHEMA,
        [make_poll(2, "A/B", RISING_CLOSES), make_poll(3, "A/B", None)],
    )
    deliver(
        job,
        EXCHANGE_POLLS_SCHEMA,
        [
            make_poll(1, "A/B", FALLING_CLOSES),
            make_poll(1, "A/B", FALLING_CLOSES),
            make_poll(3, "A/B", None),
        ],
    )
    assert values(job.candles(), "rsi") == [100] * 15
    assert values(job.candles(), "alerted") == [False] * 13 + [True, False]
    assert job.failed_polls.read().count() == 1


def test_running_job_processes_new_files(spark, home, tmp_path):
    job = ClosedBarJob(spark, home)
    append_parquet_file(tmp_path / "landing", TICKS_SCHEMA, [make_tick(1, 0, 1.0)])
    append_parquet_file(tmp_path / "next", TICKS_SCHEMA, [make_tick(2, DAY_MS, 2.0)])
    queries = job.start(
        read_landing_stream(spark, str(tmp_path / "landing"), TICKS_SCHEMA),
        "100 milliseconds",
    )
    (tmp_path / "next").rename(tmp_path / "landing" / "next")
    for query in queries:
        query.processAllAvailable()
        query.stop()
    assert values(job.bars(), "close") == [1]


def falling_ticks(pair: int) -> list[dict]:
    return [
        make_tick(100 * pair + n, n * 15 * MINUTE_MS, 100.0 - n) | {"pair": f"P{pair}"}
        for n in range(40)
    ]


def failing_polls(pair: int) -> list[dict]:
    return [
        make_poll(
            100 * pair + n, f"P{pair}", None, fetched_ms=MONDAY_MS + n * n * MINUTE_MS
        )
        for n in range(20)
    ]


@pytest.mark.parametrize(
    ("kind", "result", "schema", "rows_of", "rows_per_pair"),
    [
        (ClosedBarJob, ClosedBarJob.bars, TICKS_SCHEMA, falling_ticks, 39),
        (TickAlertJob, TickAlertJob.alerts, TICKS_SCHEMA, falling_ticks, 11),
        (
            FetchOutageJob,
            FetchOutageJob.closed,
            EXCHANGE_POLLS_SCHEMA,
            failing_polls,
            3,
        ),
    ],
)
def test_small_batch_size_drops_no_rows_from_backlog_with_one_file_per_pair(
    spark, tmp_path, kind, result, schema, rows_of, rows_per_pair
):
    for pair in range(4):
        append_parquet_file(tmp_path / "landing", schema, rows_of(pair))
    backlog_bytes = sum(
        path.stat().st_size for path in list_parquet_files(tmp_path / "landing")
    )
    outputs = []
    for batch_count in (1, 2):
        job = kind(spark, str(tmp_path / f"home{batch_count}"))
        source = read_landing_stream(spark, str(tmp_path / "landing"), schema)
        ArrivalOrderRunner(job, backlog_bytes // batch_count + 1).run_available(source)
        assert (
            len(list(tmp_path.glob(f"home{batch_count}/delivered/*/*"))) == batch_count
        )
        outputs.append(sorted(result(job).collect()))
    assert outputs[0] == outputs[1] and len(outputs[0]) == 4 * rows_per_pair


def test_out_of_order_rows_are_recorded(spark, home, deliver):
    runner = ArrivalOrderRunner(ClosedBarJob(spark, home), 2**30)
    deliver(runner, TICKS_SCHEMA, [make_tick(1, DAY_MS, 1.0)])
    deliver(runner, TICKS_SCHEMA, [make_tick(2, 0, 2.0), make_tick(3, 2 * DAY_MS, 3.0)])
    assert values(spark.read.parquet(f"{home}/out_of_order"), "seq", order="seq") == [2]


def test_tick_alerts_recover_from_crash_between_batch_write_and_commit(
    spark, home, deliver, tmp_path
):
    job = TickAlertJob(spark, home)
    ticks = falling_ticks(1)
    deliver(job, TICKS_SCHEMA, ticks[:35])
    for commits_dir in tmp_path.glob("home/progress/*/commits"):
        max(path for path in commits_dir.iterdir() if path.name.isdigit()).unlink()
    deliver(job, TICKS_SCHEMA, ticks[35:])
    assert values(job.alerts(), "close") == [100.0 - n for n in range(27, 38)]


def test_skewed_series_is_split_across_partitions(spark, monkeypatch):
    key_exprs = [
        "IF(id % 2 = 0, 'HOT', string(id % 22)) AS symbol",
        "'1m' AS timeframe",
    ]
    bar_exprs = [
        f"{MONDAY_MS} + (id DIV 8 - id % 3) * 3600000 AS open_time",
        "2 + sin(id) AS close",
        "id * 100 AS revision",
    ]
    closes = spark.range(6_000).selectExpr(*key_exprs, *bar_exprs)
    empty_state = empty(spark, BAR_STATE_SCHEMA)
    expected = sorted(compute_revised_bar_rsi(empty_state, closes).collect())
    partition_counts = []

    def spy_on_split(*args, **kwargs) -> pieces.ChunkedFrame:
        chunked = pieces.split_into_pieces(*args, **kwargs)
        partition_counts.append(
            chunked.rows.filter("symbol = 'HOT'")
            .select(spark_partition_id())
            .distinct()
            .count()
        )
        return chunked

    for module in (rolling, running):
        monkeypatch.setattr(module, "split_into_pieces", spy_on_split)
    with session_setting(spark, pieces.CHUNK_ROWS_SETTING, 100):
        assert (
            sorted(compute_revised_bar_rsi(empty_state, closes).collect()) == expected
        )
    assert (
        len(expected) > 1_000
        and len(partition_counts) == 2
        and min(partition_counts) > 1
    )
