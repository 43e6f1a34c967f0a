"""Tests for the command-line interface."""

import pytest

from milepost.cli import main
from milepost.jobs.fine_ledger import FineLedger
from milepost.jobs.revisions import ReportStore
from tests.golden import INPUT_LINES, EXPECTED_RESULTS, results_in, write_lines
from tests.support import assert_rows, make_speeding_crossing, write_tables

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def source(tmp_path):
    return write_lines(tmp_path / "reports.txt", INPUT_LINES)


@pytest.fixture
def data_dir(tmp_path):
    entry_report, exit_report = make_speeding_crossing(0)
    withdrawal = {**exit_report, "revision_id": 1, "withdrawn": True}
    return write_tables(
        tmp_path,
        position_reports=[entry_report, exit_report],
        report_revisions=[withdrawal],
    )


@pytest.mark.parametrize(
    ("command", "name"),
    [
        ("speed-radar", "speedfines.csv"),
        ("average-speed", "avgspeedfines.csv"),
        ("accident-reporter", "accidents.csv"),
    ],
)
def test_single_detector_writes_only_its_output_file(source, out, command, name):
    main([command, source, str(out), "--single-file"])
    assert results_in(out) == {name: EXPECTED_RESULTS[name]}


def test_options_override_default_rules(source, out):
    rule_options = "--speed-limit 91 --zone 53 56 --avg-limit 390 --gap 90 --run-length 3 --span 10"
    main(["traffic-control", source, str(out), "--file-order", *rule_options.split()])
    assert results_in(out) == {
        "speedfines.csv": [],
        "avgspeedfines.csv": ["0,90,5,0,0,397.6782"],
        "accidents.csv": ["0,10,12,2,13,1,70000"],
    }


@pytest.mark.parametrize(
    "arguments",
    ["", "traffic-control", "traffic-control a", "stream accidents a b --delay 5"],
)
def test_invalid_arguments_exit_with_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code != 0
    assert "usage:" in capsys.readouterr().err


def test_ingest(spark, source, out):
    main(["ingest", source, str(out)])
    assert spark.read.parquet(str(out / "reports")).count() == len(INPUT_LINES)


def test_streaming_job_writes_fines(spark, data_dir, out):
    main(["stream", "avg-speed-fines", f"{data_dir}/position_*", str(out), "--final"])
    assert_rows(
        spark.read.parquet(str(out / "avg_speed_fines")), [(0, 100, 1, 0, 0, 380.2798)]
    )


def test_streaming_job_accepts_late_data_within_configured_delay(spark, tmp_path, out):
    command = [
        "stream",
        "avg-speed-fines",
        f"{tmp_path}/in/*/position_*",
        str(out),
        "--delay",
        "1000",
    ]
    for batch_name, reports, options in [
        ("first", make_speeding_crossing(900), []),
        ("second", make_speeding_crossing(0, vid=2), ["--final"]),
    ]:
        (tmp_path / "in" / batch_name).mkdir(parents=True)
        write_tables(tmp_path / "in" / batch_name, position_reports=reports)
        main([*command, *options])
    assert spark.read.parquet(str(out / "avg_speed_fines")).count() == 2


def test_updates_report_store_and_fine_ledger(spark, data_dir, out):
    reports_path = f"{data_dir}/position_reports.parquet"
    revisions_path = f"{data_dir}/report_revisions.parquet"
    main(
        [
            "update-reports",
            str(out / "store"),
            "--reports",
            reports_path,
            "--revisions",
            revisions_path,
        ]
    )
    assert_rows(
        ReportStore(spark, str(out / "store")).reports().select("time_s"), [(0,)]
    )
    main(["update-fines", str(out / "ledger"), "1", reports_path])
    assert FineLedger(spark, str(out / "ledger")).fines().count() == 1


def test_lists_and_runs_catalog_query(spark, capsys, data_dir, out):
    main(["list"])
    assert "vehicle_trips" in capsys.readouterr().out
    main(["query", "vehicle_trips", data_dir, str(out)])
    assert spark.read.parquet(str(out)).count() == 1
