"""Tests for the jobs that maintain tables, covering reruns and out-of-order input."""

import pytest
from pyspark.sql import DataFrameWriter

from milepost.jobs.fine_ledger import FineLedger
from milepost.jobs.ingest import (
    ingest_reports,
    load_valid_files,
    get_loaded_files_table,
)
from milepost.jobs.revisions import ReportStore
from milepost.operators import joins
from tests.golden import read_sorted_lines, write_lines
from tests.support import (
    assert_rows,
    make_speeding_crossing,
    get_executed_plan,
    make_df,
    make_report,
    table,
)

SECONDS_PER_DAY = 86_400


def test_ingest_partitions_by_day_and_rerun_overwrites_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    first_input = write_lines(
        tmp_path / "first", ["-1,1,2,3,4,5,6,7", "86400,1,2,3,4,5,6,7", "made-up junk"]
    )
    assert_rows(
        ingest_reports(spark, first_input, str(output_dir)).select("day_no", "time_s"),
        [(-1, -1), (1, SECONDS_PER_DAY)],
    )
    assert read_sorted_lines(output_dir / "rejected") == ["made-up junk"]

    assert (
        ingest_reports(
            spark,
            write_lines(tmp_path / "second", ["0,1,2,3,4,5,6,7"]),
            str(output_dir),
        ).count()
        == 1
    )
    assert [path.name for path in (output_dir / "reports").glob("day_no=*")] == [
        "day_no=0"
    ]
    assert read_sorted_lines(output_dir / "rejected") == []


def test_file_is_loaded_exactly_once_and_only_when_all_lines_are_valid(spark, tmp_path):
    valid_lines = [
        (1, 10, "0,1,2,3,4,5,6,7"),
        (2, 10, "0,1,2,3,4,5,6,7"),
        (3, 20, "1,1,2,3,4,5,6,7"),
    ]
    load_results = load_valid_files(
        table(spark, [*valid_lines, (4, 20, "made-up junk")], "report_lines"),
        str(tmp_path),
    )
    assert_rows(
        load_results, [(10, 2, 0, None, "loaded", 2), (20, 2, 1, 4, "failed", 0)]
    )

    load_results = load_valid_files(
        table(spark, valid_lines, "report_lines"), str(tmp_path)
    )
    assert_rows(
        load_results, [(10, 2, 0, None, "loaded", 2), (20, 1, 0, None, "loaded", 1)]
    )
    assert get_loaded_files_table(spark, str(tmp_path)).read().count() == 3


def test_revisions_are_idempotent_and_order_independent(spark, tmp_path):
    def apply_revisions(*revisions):
        store.apply_revisions(table(spark, revisions, "report_revisions"))

    def make_revision(revision_id, report_id, time_s, withdrawn=False):
        return make_report(
            time_s,
            revision_id=revision_id,
            report_id=report_id,
            withdrawn=withdrawn,
            arrived_s=0,
        )

    store = ReportStore(spark, str(tmp_path))
    reports = table(
        spark,
        [make_report(day * SECONDS_PER_DAY, report_id=day) for day in (1, 2, 3, 3)],
    )
    store.add_reports(reports)
    untouched_files = {
        file for file in store.reports().inputFiles() if "day_no=3" in file
    }

    newer = [
        make_revision(11, 1, 5 * SECONDS_PER_DAY),
        make_revision(12, 2, 0, withdrawn=True),
        make_revision(14, 4, 3 * SECONDS_PER_DAY),
    ]
    older = [
        make_revision(1, 1, 77),
        make_revision(2, 2, 77),
        make_revision(4, 4, 77, withdrawn=True),
    ]
    apply_revisions(*newer)
    files = set(store.reports().inputFiles())
    assert untouched_files < files
    apply_revisions(*older)
    apply_revisions(*newer)
    store.add_reports(reports)
    assert set(store.reports().inputFiles()) == files
    expected = [
        (1, 5 * SECONDS_PER_DAY, True),
        (3, 3 * SECONDS_PER_DAY, False),
        (4, 3 * SECONDS_PER_DAY, True),
    ]
    assert_rows(store.reports().select("report_id", "time_s", "revised"), expected)


def test_load_reads_only_affected_partitions_and_revision_reads_no_reports(
    spark, tmp_path, files_read
):
    store = ReportStore(spark, str(tmp_path))
    reports = [make_report(day * SECONDS_PER_DAY) for day in range(3)]
    store.add_reports(table(spark, reports))
    store.add_reports(table(spark, [reports[2], make_report(2 * SECONDS_PER_DAY + 1)]))
    revision = reports[0] | {
        "time_s": 2 * SECONDS_PER_DAY + 2,
        "revision_id": 1,
        "withdrawn": False,
    }
    store.apply_revisions(table(spark, [revision], "report_revisions"))
    assert [file.split("/")[-2] for file in files_read] == ["day_no=2"]
    assert_rows(
        store.reports(days=[0, 2]).select("time_s"),
        [(2 * SECONDS_PER_DAY + second,) for second in range(3)],
    )


@pytest.mark.parametrize(("days", "shuffles"), [(3, 1), (20, 2)])
def test_load_repartitions_by_day_only_when_it_spans_many_days(
    spark, tmp_path, monkeypatch, days, shuffles
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    store = ReportStore(spark, str(tmp_path))
    store.add_reports(
        table(spark, [make_report(day * SECONDS_PER_DAY) for day in range(days)] * 2)
    )
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [shuffles]
    assert_rows(
        store.reports().select("time_s"),
        [(day * SECONDS_PER_DAY,) for day in range(days)],
    )


def test_reports_are_bloom_filtered_when_revisions_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    store = ReportStore(spark, str(tmp_path))
    reports = [make_report(0, report_id=report_id) for report_id in range(1000)]
    withdrawals = [
        row | {"revision_id": row["report_id"], "withdrawn": True}
        for row in reports[::10]
    ]
    store.add_reports(table(spark, reports))
    store.apply_revisions(table(spark, withdrawals, "report_revisions"))
    assert "bloom_bits" in get_executed_plan(store.reports())
    assert_rows(
        store.reports().select("report_id"),
        [(report_id,) for report_id in range(1000) if report_id % 10],
    )


@pytest.mark.parametrize(
    "max_rows", [1, 50, 1000], ids=["full filter", "sparse filter", "broadcast"]
)
def test_bloom_anti_join_matches_plain_anti_join(spark, monkeypatch, max_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_rows)
    rows = [(1, key) for key in [None, *range(-200, 200)]] * 2
    excluded_keys_df = make_df(
        spark, [(key,) for key in [None, 0, *range(-300, 300, 3)]], "key int"
    )
    result = joins.bloom_anti_join(
        make_df(spark, rows, "value int, key bigint"), excluded_keys_df
    )
    assert_rows(result, [(value, key) for value, key in rows if key is None or key % 3])


def test_incremental_runs_insert_update_and_delete_fines(spark, tmp_path):
    midnight_crossing = make_speeding_crossing(SECONDS_PER_DAY - 50, vid=1)
    earlier_entry_reports = [make_report(SECONDS_PER_DAY - 1010, vid=2, pos=275_000)]
    slow_exit_reports = [
        make_report(SECONDS_PER_DAY - 1900 + 100 * step, vid=3, pos=296_000)
        for step in range(9)
    ]
    ledger = FineLedger(spark, str(tmp_path))
    ledger.run(
        1,
        table(
            spark,
            midnight_crossing[:1]
            + make_speeding_crossing(SECONDS_PER_DAY - 1000, 2)
            + make_speeding_crossing(SECONDS_PER_DAY - 2000, 3)
            + make_speeding_crossing(-SECONDS_PER_DAY, 4),
        ),
    )
    old_files = {file for file in ledger.fines().inputFiles() if "end_day=-1" in file}

    for _ in range(2):
        FineLedger(spark, str(tmp_path)).run(
            2,
            table(
                spark, midnight_crossing[1:] + earlier_entry_reports + slow_exit_reports
            ),
        )
    assert_rows(
        ledger.fines().select("vid", "time1"),
        [(1, SECONDS_PER_DAY - 50), (2, SECONDS_PER_DAY - 1010), (4, -SECONDS_PER_DAY)],
    )
    assert_rows(
        ledger.fines(after_run=1).select("vid", "time1"),
        [
            (2, SECONDS_PER_DAY - 1000),
            (3, SECONDS_PER_DAY - 2000),
            (4, -SECONDS_PER_DAY),
        ],
    )
    assert old_files < set(ledger.fines().inputFiles())


def test_retry_completes_run_that_failed_between_table_commits(spark, tmp_path):
    ledger = FineLedger(spark, str(tmp_path))
    reports = table(spark, make_speeding_crossing(0))
    ledger.run(1, reports)
    (tmp_path / "fines" / "_versions" / "1.json").unlink()
    assert ledger.fines().isEmpty()
    ledger.run(1, reports)
    assert ledger.fines().count() == 1


def test_late_report_rewrites_only_partitions_spanned_by_its_sessions(spark, tmp_path):
    parked_for_days = [
        make_report(time_s, vid=2, pos=279_000)
        for time_s in range(1000, 3 * SECONDS_PER_DAY, 100)
    ]
    ledger = FineLedger(spark, str(tmp_path))
    ledger.run(
        1,
        table(
            spark,
            parked_for_days + make_speeding_crossing(5 * SECONDS_PER_DAY + 1000, vid=3),
        ),
    )
    later_files = {file for file in ledger.fines().inputFiles() if "end_day=5" in file}

    ledger.run(
        2,
        table(
            spark,
            make_speeding_crossing(2000, vid=1) + make_speeding_crossing(2000, vid=2),
        ),
    )
    assert_rows(ledger.fines().select("vid"), [(1,), (3,)])
    assert later_files and later_files < set(ledger.fines().inputFiles())
