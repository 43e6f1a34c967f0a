"""Micro-batch tests for the streaming jobs: output timing, late data handling and failure recovery."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from milepost.schema import TABLE_SCHEMAS
from milepost.streaming import jobs, tables
from milepost.streaming.accident_warnings import start_accident_warnings, warnings_table
from milepost.streaming.late_reports import (
    late_reports_table,
    on_time_fines_table,
    start_punctual_fines,
)
from milepost.streaming.replay import replay
from milepost.streaming.run import StreamRun
from tests.support import (
    make_arrow_table,
    assert_rows,
    make_speeding_crossing,
    forget_last_commit,
    make_report,
    create_session_with_settings,
    make_standstill,
    table,
)


class StreamingJobHarness:
    """Feeds reports to a streaming job, restarting it from its checkpoint for each delivery."""

    def __init__(
        self, spark, base_dir, start, interval=None, rows_of="position_reports"
    ):
        self._folder = base_dir
        self._start = start
        self._files = 0
        (base_dir / "in").mkdir()
        self.run = StreamRun(
            spark, str(base_dir / "out"), str(base_dir / "state"), interval
        )
        self._schema = TABLE_SCHEMAS[rows_of]
        self.stream = spark.readStream.schema(self._schema).parquet(
            str(base_dir / "in")
        )
        self.queries = []

    def start(self, stream, run):
        self.queries = self._start(stream, run)
        return self.queries

    def put(self, reports):
        self._files += 1
        pq.write_table(make_arrow_table(reports, self._schema), self._folder / "draft")
        (self._folder / "draft").rename(self._folder / "in" / f"{self._files}.parquet")

    def deliver(self, reports, end=False):
        self.put(reports)
        self.run.execute(self.start, self.stream, final=end)

    def forget_last_commit(self):
        forget_last_commit(self._folder / "state")


@pytest.fixture
def feed_to(spark, tmp_path):
    return partial(
        StreamingJobHarness,
        create_session_with_settings(spark, {"spark.sql.shuffle.partitions": "3"}),
        tmp_path,
    )


def test_ingest_writes_or_quarantines_each_line_exactly_once_after_crash(feed_to):
    # Lines 2 and 4 are deliberately corrupted.
    harness = feed_to(jobs.start_ingest, rows_of="report_lines")
    harness.deliver([(1, 0, "0,1,2,3,4,5,6,7"), (2, 0, "0,1,x,3,4,5,6,7")])
    harness.forget_last_commit()
    harness.deliver([(3, 0, "0,1,2,3,4,5,6,7"), (4, 0, "")])
    assert_rows(harness.run.read("reports").select("line_id", "pos"), [(1, 7), (3, 7)])
    assert_rows(
        harness.run.read("rejected").select("line_id", "line"),
        [(2, "0,1,x,3,4,5,6,7"), (4, "")],
    )


def test_speed_fines_are_written_exactly_once_after_crash(feed_to):
    harness = feed_to(jobs.start_speed_fines)
    harness.deliver([make_report(30, spd=91)] * 2 + [make_report(60, spd=90)])
    harness.forget_last_commit()
    harness.deliver([make_report(0, spd=92)])
    assert_rows(harness.run.read("speed_fines").select("spd"), [(91,), (91,), (92,)])


def test_sessions_close_after_gap_or_at_end_of_stream(feed_to, caplog):
    def read_fined_vehicles():
        return harness.run.read("avg_speed_fines").select("vid")

    harness = feed_to(jobs.start_avg_speed_fines)
    entry_report, exit_report = make_speeding_crossing(0, vid=1, seconds=120)
    harness.deliver([entry_report, make_report(120, vid=9, pos=285_000)])
    harness.deliver([exit_report, *make_speeding_crossing(141, vid=2)])
    assert_rows(read_fined_vehicles(), [(1,)])

    harness.forget_last_commit()
    harness.deliver(make_speeding_crossing(-500, vid=3), end=True)
    assert_rows(read_fined_vehicles(), [(1,), (2,)])
    assert (
        sum(
            progress.stateOperators[0].numRowsDroppedByWatermark
            for progress in harness.queries[0].recentProgress
        )
        > 0
    )
    assert caplog.text.count("behind the watermark were dropped") == 1


def test_multi_zone_sessions_close_after_per_zone_gap_or_at_end_of_stream(
    spark, feed_to
):
    zones_df = table(
        spark,
        [(1, 0, None, 52, 56, 60, 100), (2, 0, None, 52, 56, 60, 300)],
        "control_zones",
    )
    harness = feed_to(partial(jobs.start_multi_zone_fines, zones=zones_df))
    harness.deliver([*make_speeding_crossing(0), make_report(250, vid=9, pos=285_000)])
    assert_rows(harness.run.read("multi_zone_fines").select("zone_id"), [(1,)])
    harness.deliver([], end=True)
    assert_rows(harness.run.read("multi_zone_fines").select("zone_id"), [(1,), (2,)])


def test_running_job_flags_silent_vehicle_without_further_reports_from_it(feed_to):
    harness = feed_to(jobs.start_silent_in_zone, interval="100 milliseconds")
    (query,) = harness.start(harness.stream, harness.run)
    try:
        harness.put(
            [make_report(0, vid=1, pos=285_000), make_report(0, vid=2, pos=285_000)]
        )
        query.processAllAvailable()
        harness.put([make_report(120, vid=2, xway=None), make_report(121, vid=3)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(harness.run.read("silent_in_zone").select("vid", "time_s"), [(1, 0)])


def test_accident_alert_is_emitted_in_batch_that_completes_its_frame_regardless_of_lateness(
    feed_to,
):
    harness = feed_to(jobs.start_accidents)
    harness.deliver(make_standstill([0, 90]) + make_standstill([500_000], vid=2))
    harness.deliver(make_standstill([60, 30], arrived_s=600_000))
    assert_rows(harness.run.read("accidents").select("time1", "time2"), [(0, 90)])


def test_arrival_order_is_preserved_when_hot_key_is_split_into_ranges(feed_to):
    times = [30 * (step * step % 7) for step in range(600)] + [0, 30, 60, 90] * 50
    reports = [
        make_report(time_s, spd=0, arrived_s=index // 9)
        for index, time_s in enumerate(times)
    ]
    frames = [times[index : index + 4] for index in range(len(times) - 3)]
    harness = feed_to(jobs.start_accidents)
    harness.deliver(reports[:701][::-1])
    harness.forget_last_commit()
    harness.deliver(reports[701:][::-1])
    expected = [(min(frame),) for frame in frames if max(frame) - min(frame) == 90]
    assert_rows(harness.run.read("accidents").select("time1"), expected)


def test_reordering_waits_for_delayed_report_despite_clock_skew(feed_to):
    harness = feed_to(jobs.start_reordered_accidents)
    harness.deliver(
        make_standstill([80, 110, 140], 1)
        + make_standstill([80, 110, 140], 2)
        + make_standstill([410], 9, arrived_s=290)
    )
    delayed_reports = make_standstill([170], 1, arrived_s=290) + make_standstill(
        [170], 2, arrived_s=291
    )
    harness.deliver(delayed_reports + make_standstill([500], 9))
    assert_rows(
        harness.run.read("reordered_accidents").select("vid", "time1"), [(1, 80)]
    )


def test_lateness_is_consistent_within_batch_and_when_arrival_second_spans_batches(
    feed_to,
):
    def make_crossing(vid, start_s, arrived_s):
        return make_speeding_crossing(start_s, vid, seconds=10, arrived_s=arrived_s)

    harness = feed_to(start_punctual_fines)
    fines_table = on_time_fines_table(harness.run)
    harness.deliver(
        make_crossing(1, 0, 10)
        + make_crossing(2, 490, 500)
        + make_crossing(3, 380, 501)
        + make_crossing(4, 990, 1000)
    )
    assert_rows(fines_table.read().select("vid"), [(1,)])

    harness.forget_last_commit()
    continuation_report = make_report(600, vid=2, pos=300_000, arrived_s=1000)
    harness.deliver(
        [
            continuation_report,
            *make_crossing(5, 400, 1000),
            *make_crossing(6, 400, 1001),
            *make_crossing(7, 881, 1001),
        ],
        end=True,
    )
    assert_rows(
        fines_table.read().select("vid", "time2"),
        [(1, 10), (2, 600), (4, 1000), (5, 410), (7, 891)],
    )
    assert late_reports_table(harness.run).read().count() == 3


def test_warnings_wait_for_same_second_alerts_and_retain_earlier_alerts(feed_to):
    harness = feed_to(start_accident_warnings)
    approaching_report = make_report(90, vid=2, pos=400)
    harness.deliver([*make_standstill([0, 30, 60]), approaching_report])
    harness.deliver(
        [*make_standstill([90]), approaching_report, make_report(150, vid=9, pos=9000)]
    )
    assert_rows(
        warnings_table(harness.run).read().select("vid", "distance_m"), [(2, 600)]
    )

    harness.forget_last_commit()
    harness.deliver(
        [make_report(150, vid=3, pos=999), make_report(151, vid=4, pos=999)], end=True
    )
    assert_rows(
        warnings_table(harness.run).read().select("vid", "distance_m"),
        [(2, 600), (3, 1)],
    )


def test_warnings_wait_exactly_the_configured_delay(feed_to, caplog):
    harness = feed_to(partial(start_accident_warnings, delay_s=100))
    harness.deliver(
        [
            *make_standstill([0, 30, 60]),
            make_report(120, vid=2, pos=400),
            make_report(190, vid=9, pos=9000),
        ]
    )
    harness.deliver([*make_standstill([90]), make_report(225, vid=9, pos=9900)])
    harness.deliver(
        [make_report(124, vid=3, pos=400), make_report(125, vid=4, pos=400)], end=True
    )
    assert_rows(warnings_table(harness.run).read().select("vid"), [(2,), (4,)])
    assert "batch 2: 1 late reports were set aside" in caplog.text


def test_traffic_window_is_emitted_after_allowed_lateness_expires(feed_to):
    harness = feed_to(jobs.start_segment_traffic)
    harness.deliver(
        [
            make_report(-300, vid=1, spd=91),
            make_report(-1, vid=1, spd=None),
            make_report(239, vid=9, arrived_s=119),
        ]
    )
    assert harness.run.read("segment_traffic").isEmpty()
    harness.deliver(
        [
            make_report(-1, vid=2, spd=0, arrived_s=119),
            make_report(-1, vid=3, arrived_s=120),
            make_report(241, vid=9),
        ]
    )
    assert_rows(
        harness.run.read("segment_traffic"), [(0, 0, 0, -300, 3, 2, 1, 1, 45.5)]
    )


def test_traffic_windows_closed_within_one_batch_are_not_stored_in_state(
    spark, tmp_path, feed_to
):
    harness = feed_to(jobs.start_segment_traffic)
    harness.deliver(
        [make_report(0, vid) for vid in range(50)] + [make_report(1000, vid=7)]
    )
    assert_rows(harness.run.read("segment_traffic"), [(0, 0, 0, 0, 50, 50, 0, 0, 50.0)])
    assert not any(
        operator.numRowsUpdated
        for progress in harness.queries[0].recentProgress
        for operator in progress.stateOperators
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "state" / "open_windows")).select(
            "window_s", "vid"
        ),
        [(900, 7)],
    )


def test_traffic_window_counts_distinct_vehicles_after_crash_and_never_reopens(
    feed_to, caplog
):
    harness = feed_to(jobs.start_segment_traffic)
    harness.deliver([make_report(0, vid=1), make_report(540, vid=9)])
    harness.deliver(
        [make_report(30, vid=1), make_report(30, vid=2), make_report(541, vid=9)]
    )
    harness.forget_last_commit()
    harness.deliver([make_report(60, vid=3), make_report(300, vid=3)], end=True)
    counts_df = harness.run.read("segment_traffic").select(
        "window_s", "n_reports", "n_vehicles"
    )
    assert_rows(counts_df, [(0, 3, 2), (300, 3, 2)])
    assert "1 late reports were set aside" in caplog.text


def test_dedup_removes_duplicates_regardless_of_arrival_gap(feed_to):
    harness = feed_to(tables.start_report_dedup)
    harness.deliver(
        [
            make_report(0, spd=None, report_id=8, arrived_s=1),
            make_report(0, spd=None, report_id=5, arrived_s=2),
        ]
    )
    harness.forget_last_commit()
    harness.deliver(
        [
            make_report(0, spd=None, report_id=1, arrived_s=10**9),
            make_report(0, spd=7, report_id=2, arrived_s=10**9),
        ]
    )
    assert_rows(
        tables.unique_reports_table(harness.run).read().select("report_id"),
        [(8,), (2,)],
    )


def test_dedup_reads_only_hour_partitions_of_delayed_reports(feed_to, files_read):
    harness = feed_to(tables.start_report_dedup)
    harness.deliver([make_report(3600 * hour) for hour in range(4)])
    harness.deliver([make_report(3600, arrived_s=11_000), make_report(11_000)])
    assert [file.split("/")[-2] for file in files_read if "unique_reports" in file] == [
        "hour_no=1"
    ]
    assert tables.unique_reports_table(harness.run).read().count() == 5


def test_position_upsert_does_not_read_or_rewrite_other_vehicles(
    spark, feed_to, files_read
):
    harness = feed_to(tables.start_vehicle_positions)
    harness.deliver([make_report(0, vid) for vid in range(50)])
    harness.deliver([make_report(30, vid=1), make_report(60, vid=1)])
    assert not files_read
    files_before, files_after = (
        set(tables.positions_table(harness.run).read(before=batch_id).inputFiles())
        for batch_id in (1, 2)
    )
    assert files_before < files_after
    assert_rows(
        spark.read.parquet(*files_after - files_before).select("vid", "time_s"),
        [(1, 60)],
    )


def test_out_of_order_report_does_not_overwrite_newer_position(feed_to):
    harness = feed_to(tables.start_vehicle_positions)
    harness.deliver([make_report(60, vid=1, pos=600), make_report(60, vid=2, pos=600)])
    harness.forget_last_commit()
    harness.deliver(
        [
            make_report(30, vid=1, pos=300),
            make_report(90, vid=2, pos=900),
            make_report(120, vid=2, pos=None),
        ]
    )
    assert_rows(
        tables.positions_table(harness.run).read().select("vid", "pos"),
        [(1, 600), (2, 900)],
    )


def test_query_failure_stops_all_queries(feed_to):
    def start_queries(reports_df, run):
        return [
            run.append(reports_df, "copy"),
            run.for_each_batch(reports_df, "broken", lambda *_: 1 / 0),
        ]

    harness = feed_to(start_queries, interval="100 milliseconds")
    with pytest.raises(Exception, match="ZeroDivisionError"):
        harness.deliver([make_report(0)])
    assert not any(query.isActive for query in harness.queries)


def test_replay_delivers_each_row_exactly_once_in_order(spark):
    source_df = table(spark, [make_report(step % 50) for step in range(200)])
    row_counts = []
    with replay(source_df, "time_s", deliveries=4) as feed:
        for is_last in feed.deliveries():
            delivered_rows = spark.read.parquet(feed.path).collect()
            assert_rows(
                delivered_rows,
                source_df.filter(
                    source_df.time_s <= max(row.time_s for row in delivered_rows)
                ),
            )
            row_counts.append((len(delivered_rows), is_last))
    assert row_counts == [(48, False), (100, False), (148, False), (200, True)]
