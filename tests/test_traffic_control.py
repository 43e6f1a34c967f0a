"""End-to-end tests for the traffic control jobs, from report files to CSV results."""

import os

import pyarrow.parquet as pq
import pytest

from milepost.cli import main
from milepost.jobs.traffic_control import (
    ACCIDENTS_IN_FILE_ORDER,
    read_results,
    run_traffic_control,
)
from milepost.sources.filesystem import StoragePath
from milepost.streaming.traffic_control import run_stream_traffic_control
from tests.golden import (
    INPUT_LINES,
    EXPECTED_RESULTS,
    read_sorted_lines,
    results_in,
    write_lines,
)
from tests.support import assert_rows, forget_last_commit, create_session_with_settings

# Deliberately corrupted for the tests.
BAD_LINES = ["", ' 1,2,"95",4,5,6,7,8 ', "5,77,50,0,x,0,10,52800"]


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def source(tmp_path):
    return write_lines(tmp_path / "reports.txt", INPUT_LINES + BAD_LINES)


@pytest.mark.parametrize("single_file", [True, False])
def test_writes_results_and_overwrites_on_rerun_in_either_layout(
    spark, tmp_path, source, out, single_file
):
    run_traffic_control(spark, source, str(out), single_file=single_file)
    assert results_in(out) == EXPECTED_RESULTS
    assert read_sorted_lines(out / "rejected") == BAD_LINES
    assert all((out / name).is_file() == single_file for name in EXPECTED_RESULTS)

    (out / "notes.txt").write_text("not ours")
    run_traffic_control(
        spark,
        write_lines(tmp_path / "nothing.txt", []),
        str(out),
        single_file=single_file,
    )
    assert results_in(out) == {name: [] for name in EXPECTED_RESULTS}
    assert read_sorted_lines(out / "rejected") == []
    assert read_results(spark, str(out)).isEmpty()

    run_traffic_control(spark, source, str(out), single_file=not single_file)
    assert (
        results_in(out)
        == results_in(min((out / "_superseded").iterdir()))
        == EXPECTED_RESULTS
    )
    assert all((out / name).is_file() != single_file for name in EXPECTED_RESULTS)
    output_names = {name for name in os.listdir(out) if not name.endswith(".crc")}
    assert output_names == {
        *EXPECTED_RESULTS,
        "rejected",
        "notes.txt",
        "_results",
        "_superseded",
    }


@pytest.mark.parametrize("foreign", ["accidents.csv", "accidents.csv/part-0"])
def test_refuses_to_overwrite_unrelated_data_and_leaves_output_unchanged(
    spark, source, out, foreign
):
    write_lines(out / foreign, ["keep"])
    with pytest.raises(FileExistsError):
        run_traffic_control(spark, source, str(out))
    assert os.listdir(out) == ["accidents.csv"]
    assert read_sorted_lines(out / "accidents.csv") == ["keep"]


def test_retry_succeeds_after_failure_during_publish(spark, source, out, monkeypatch):
    original_move_to = StoragePath.move_to

    def failing_move_to(path, target):
        if target == str(out / "accidents.csv"):
            raise InterruptedError
        original_move_to(path, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", failing_move_to)
        run_traffic_control(spark, source, str(out))
    run_traffic_control(spark, source, str(out))
    assert results_in(out) == EXPECTED_RESULTS


def test_strict_mode_fails_on_malformed_line_unused_by_detectors_and_keeps_previous_output(
    spark, tmp_path, out
):
    run_traffic_control(
        spark, write_lines(tmp_path / "good.txt", INPUT_LINES), str(out), strict=True
    )
    with pytest.raises(Exception, match="invalid report line '5,77,50,0,x.*bad.txt"):
        run_traffic_control(
            spark,
            write_lines(tmp_path / "bad.txt", BAD_LINES[-1:]),
            str(out),
            strict=True,
        )
    assert results_in(out) == EXPECTED_RESULTS


def test_results_are_independent_of_line_order_and_file_splits(spark, tmp_path, out):
    for file_index in range(3):
        write_lines(
            tmp_path / "in" / f"{file_index}.txt", INPUT_LINES[file_index::3][::-1]
        )
    run_traffic_control(spark, str(tmp_path / "in"), str(out))
    assert results_in(out) == EXPECTED_RESULTS


def test_file_order_preserves_line_order_across_partitions_and_files(
    spark, tmp_path, out
):
    # Event-time order would produce alerts for 0-90 and 30-120. In line order, only the frame 90, 0, 60, 30 matches.
    for mtime_offset, (name, times) in enumerate(
        {"b": [90, 0, 60], "a": [30, 120]}.items()
    ):
        path = write_lines(
            tmp_path / "in" / name, [f"{time_s},1,0,0,1,0,11,60000" for time_s in times]
        )
        os.utime(path, (1000 + mtime_offset, 1000 + mtime_offset))
    small_partition_spark = create_session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "30"}
    )
    run_traffic_control(
        small_partition_spark, str(tmp_path / "in"), str(out), [ACCIDENTS_IN_FILE_ORDER]
    )
    assert results_in(out) == {"accidents.csv": ["0,90,1,0,11,0,60000"]}


@pytest.mark.parametrize("job", [run_traffic_control, run_stream_traffic_control])
@pytest.mark.parametrize("paths", [("", "out"), ("in", None)])
def test_input_and_output_paths_are_required(spark, job, paths):
    with pytest.raises(ValueError, match="input path and an output folder"):
        job(spark, *paths)


def test_stream_alerts_immediately_resumes_and_closes_open_sessions_only_on_final_run(
    spark, tmp_path, out
):
    input_dir = tmp_path / "in"
    command = ["stream-traffic-control", str(input_dir), str(out)]
    early_lines = [line for line in INPUT_LINES if int(line.split(",")[0]) <= 90]
    write_lines(input_dir / "1", [*early_lines, *BAD_LINES])
    main(command)
    assert results_in(out) == {
        **EXPECTED_RESULTS,
        "avgspeedfines.csv": [],
        "accidents.csv": EXPECTED_RESULTS["accidents.csv"][:2],
    }

    forget_last_commit(out / "_checkpoints")
    os.utime(
        write_lines(input_dir / "2", INPUT_LINES[len(early_lines) : -2]),
        (0, os.path.getmtime(input_dir / "1")),
    )
    write_lines(input_dir / "3", INPUT_LINES[-2:])
    main([*command, "--final", "--max-files", "1"])
    assert results_in(out) == EXPECTED_RESULTS
    assert read_sorted_lines(out / "rejected") == BAD_LINES

    with pytest.raises(ValueError, match="has ended"):
        run_stream_traffic_control(spark, str(input_dir), str(out))


def test_clock_skew_loses_no_results_and_late_reports_are_quarantined(
    spark, tmp_path, out, caplog
):
    def make_crossing_lines(vid, start_s):
        return [
            f"{start_s},{vid},50,0,1,0,52,279000",
            f"{start_s + 100},{vid},50,0,1,0,56,296000",
        ]

    def make_stop_lines(vid, *times):
        return [f"{time_s},{vid},0,0,1,0,11,60000" for time_s in times]

    def process_file(name, *groups, final=False):
        write_lines(
            tmp_path / "in" / name, [line for group in groups for line in group]
        )
        run_stream_traffic_control(spark, str(tmp_path / "in"), str(out), final=final)
        return read_results(spark, str(out)).select("vid")

    far_future_s = 1_700_000_000
    normal_groups = [
        make_crossing_lines(1, 0),
        make_crossing_lines(2, 1000),
        make_crossing_lines(3, 1000),
        make_stop_lines(7, 1000, 1030),
    ]
    clock_skew_groups = [
        make_crossing_lines(4, 30_000),
        make_crossing_lines(5, far_future_s)[:1],
        make_stop_lines(8, far_future_s, far_future_s + 30, far_future_s + 60),
    ]
    assert_rows(process_file("1", *normal_groups, *clock_skew_groups), [(1,)])

    on_time_groups = [
        make_crossing_lines(6, 930),
        make_stop_lines(7, 1090, 1060),
        make_stop_lines(9, 0, 1, 2, 90),
    ]
    on_time_groups += [
        make_crossing_lines(5, far_future_s)[1:],
        make_stop_lines(8, far_future_s + 90),
    ]
    results_df = process_file(
        "2",
        *on_time_groups,
        make_crossing_lines(10, 929)[:1],
        make_stop_lines(7, 1029),
        final=True,
    )
    assert_rows(results_df, [(vid,) for vid in range(1, 10)])
    late_df = spark.read.parquet(f"{out}/late_reports/*").select(
        "vid", "time_s", "late_for"
    )
    assert_rows(late_df, [(10, 929, "avgspeedfines"), (7, 1029, "accidents")])
    assert "batch 1: 2 late reports were set aside" in caplog.text


def test_streaming_recorded_files_in_order_matches_batch_except_for_late_reports(
    spark, data_root, tmp_path, out
):
    lines_pdf = pq.read_table(data_root / "sf0.1" / "report_lines.parquet").to_pandas()
    file_id_bounds = [0, 4_000_000, 12_000_000, 2**62]
    for start_id, end_id in zip(file_id_bounds, file_id_bounds[1:]):
        write_lines(
            tmp_path / "in" / str(start_id),
            lines_pdf.line[lines_pdf.file_id.between(start_id, end_id - 1)],
        )
        run_stream_traffic_control(
            spark, str(tmp_path / "in"), str(out), final=end_id == file_id_bounds[-1]
        )
    run_traffic_control(spark, str(tmp_path / "in"), str(tmp_path / "batch"))

    late_vids = [
        vid
        for part_file in out.glob("late_reports/*/part-*")
        for vid in pq.read_table(part_file)["vid"].to_pylist()
    ]
    stream_rows, batch_rows = (
        read_results(spark, str(output_dir)).collect()
        for output_dir in (out, tmp_path / "batch")
    )
    assert len(late_vids) < len(lines_pdf) / 1000
    assert_rows(
        *(
            [row for row in rows if row.vid not in late_vids]
            for rows in (stream_rows, batch_rows)
        )
    )


def test_accident_reporter_stream_orders_by_file_name_and_line(spark, tmp_path, out):
    for times_by_file in {"b": [0], "a": [500, 90]}, {"c": [60, 30, 120]}:
        for name, times in times_by_file.items():
            write_lines(
                tmp_path / "in" / name,
                [f"{time_s},1,0,0,1,0,11,60000" for time_s in times],
            )
        main(["stream-accident-reporter", str(tmp_path / "in"), str(out)])
    assert results_in(out) == {"accidents.csv": ["0,90,1,0,11,0,60000"]}
