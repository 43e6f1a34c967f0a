"""Tests for how a streaming job partitions a micro-batch into tasks."""

from milepost.streaming.jobs import start_silent_in_zone
from tests.support import (
    assert_rows,
    make_report,
    create_session_with_settings,
    count_tasks_per_stage,
)
from tests.test_streaming import StreamingJobHarness


def test_large_micro_batch_is_sessionized_across_many_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("milepost.session.BYTES_PER_TASK", 2000)
    session = create_session_with_settings(spark, {"spark.sql.shuffle.partitions": "2"})
    harness = StreamingJobHarness(session, tmp_path, start_silent_in_zone)
    original_conf = session.conf.getAll
    harness.deliver([make_report(0, vid, pos=285_000) for vid in range(2000)], end=True)
    assert_rows(
        harness.run.read("silent_in_zone").select("vid"),
        [(vid,) for vid in range(2000)],
    )
    assert max(count_tasks_per_stage(spark, str(harness.queries[0].runId))) >= 10
    assert session.conf.getAll == original_conf
