"""Speed enforcement, accident detection and traffic analytics over vehicle position reports."""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from milepost.jobs import traffic_control
from milepost.jobs.fine_ledger import FineLedger
from milepost.jobs.ingest import ingest_reports
from milepost.jobs.revisions import ReportStore
from milepost.jobs.track_repair import repair_tracks
from milepost.plans.catalog import catalog
from milepost.rules import Rules, RunRule, ZoneRule
from milepost.session import start_session
from milepost.sources.tables import read_parquet, stream_reports
from milepost.streaming import jobs, tables
from milepost.streaming.accident_warnings import start_accident_warnings
from milepost.streaming.late_reports import start_punctual_fines
from milepost.streaming.run import StreamRun
from milepost.streaming.traffic_control import run_stream_traffic_control

_FILE_JOBS = {
    "traffic-control": (
        traffic_control.ALL_RESULTS,
        "write speed fines, average-speed fines and accident alerts",
    ),
    "speed-radar": ([traffic_control.SPEED_FINES], "write only the speed fines"),
    "average-speed": (
        [traffic_control.AVG_SPEED_FINES],
        "write only the average-speed fines",
    ),
    "accident-reporter": (
        [traffic_control.ACCIDENTS],
        "write only the accident alerts",
    ),
}

_STREAM_JOBS = {
    "speed-fines": jobs.start_speed_fines,
    "avg-speed-fines": jobs.start_avg_speed_fines,
    "punctual-fines": start_punctual_fines,
    "accidents": jobs.start_accidents,
    "reordered-accidents": jobs.start_reordered_accidents,
    "warnings": start_accident_warnings,
    "silent-in-zone": jobs.start_silent_in_zone,
    "segment-traffic": jobs.start_segment_traffic,
    "positions": tables.start_vehicle_positions,
    "unique-reports": tables.start_report_dedup,
}

# Maps each streaming job that waits for late reports to the name of its delay parameter.
_DELAY_PARAMETERS = {
    **dict.fromkeys(["avg-speed-fines", "warnings", "silent-in-zone"], "delay_s"),
    **dict.fromkeys(["reordered-accidents", "segment-traffic"], "max_delay_s"),
}

_FILE_STREAMS = {
    "stream-traffic-control": (
        traffic_control.ALL_RESULTS,
        "append to the three CSV results as report files appear",
    ),
    "stream-accident-reporter": (
        [traffic_control.ACCIDENTS_IN_FILE_ORDER],
        "append only alerts, going by line order",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for add_commands in (
        _add_file_jobs,
        _add_stream_jobs,
        _add_table_jobs,
        _add_queries,
    ):
        add_commands(commands)
    args = parser.parse_args(argv)
    args.command(args)


def _get_spark_session() -> SparkSession:
    return start_session("milepost")


def _add_file_jobs(commands: argparse._SubParsersAction) -> None:
    for name, (results, summary) in _FILE_JOBS.items():
        job_parser = commands.add_parser(
            name, help=summary, parents=[_build_path_parser(), _build_rule_parser()]
        )
        job_parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on an invalid line instead of setting it aside",
        )
        job_parser.add_argument(
            "--single-file",
            action="store_true",
            help="write one plain file per result, not a folder",
        )
        if traffic_control.ACCIDENTS in results:
            job_parser.add_argument(
                "--file-order",
                action="store_true",
                help="take stopped reports by line, not by time",
            )
        job_parser.set_defaults(
            command=_run_file_job, results=results, file_order=False
        )

    ingest_parser = commands.add_parser(
        "ingest",
        help="load report files into a typed table",
        parents=[_build_path_parser()],
    )
    ingest_parser.set_defaults(
        command=lambda args: ingest_reports(
            _get_spark_session(), args.input, args.output
        )
    )


def _run_file_job(args: argparse.Namespace) -> None:
    rules = _rules_from_args(args)
    overrides = (
        {traffic_control.ACCIDENTS: traffic_control.ACCIDENTS_IN_FILE_ORDER}
        if args.file_order
        else {}
    )
    results = [overrides.get(result, result) for result in args.results]
    traffic_control.run_traffic_control(
        _get_spark_session(),
        args.input,
        args.output,
        results,
        rules=rules,
        strict=args.strict,
        single_file=args.single_file,
    )


def _add_stream_jobs(commands: argparse._SubParsersAction) -> None:
    for name, (results, summary) in _FILE_STREAMS.items():
        control_parser = commands.add_parser(
            name,
            help=summary,
            parents=[
                _build_path_parser(),
                _build_trigger_parser(),
                _build_rule_parser(),
            ],
        )
        if traffic_control.AVG_SPEED_FINES in results:
            control_parser.add_argument(
                "--delay",
                type=int,
                metavar="SECONDS",
                help="how long to wait for late zone reports",
            )
        control_parser.set_defaults(
            command=_run_stream_traffic_control, results=results, delay=0
        )

    job_parser = commands.add_parser(
        "stream",
        help="run a streaming job on typed reports",
        parents=[_build_trigger_parser()],
    )
    job_parser.add_argument("job", choices=_STREAM_JOBS)
    job_parser.add_argument(
        "input", help="folder in which Parquet files of position reports appear"
    )
    job_parser.add_argument("output", help="folder for the results and checkpoints")
    job_parser.add_argument(
        "--delay",
        type=int,
        metavar="SECONDS",
        help=f"how long {', '.join(_DELAY_PARAMETERS)} wait",
    )
    job_parser.set_defaults(command=_run_stream_job, refuse=job_parser.error)


def _run_stream_traffic_control(args: argparse.Namespace) -> None:
    rules = _rules_from_args(args)
    run_stream_traffic_control(
        _get_spark_session(),
        args.input,
        args.output,
        args.results,
        rules=rules,
        delay_s=args.delay,
        interval=args.interval,
        max_files_per_batch=args.max_files,
        final=args.final,
    )


def _run_stream_job(args: argparse.Namespace) -> None:
    start_job = _STREAM_JOBS[args.job]
    if args.delay is not None:
        if args.job not in _DELAY_PARAMETERS:
            args.refuse(f"{args.job} takes no --delay")
        start_job = partial(start_job, **{_DELAY_PARAMETERS[args.job]: args.delay})
    run = StreamRun(_get_spark_session(), args.output, interval=args.interval)
    reports = stream_reports(run.spark, args.input, args.max_files)
    run.execute(start_job, reports, final=args.final, throttled=bool(args.max_files))


def _add_table_jobs(commands: argparse._SubParsersAction) -> None:
    store_parser = commands.add_parser(
        "update-reports", help="merge new reports and revisions into a stored table"
    )
    store_parser.add_argument("store", help="folder of the table")
    store_parser.add_argument(
        "--reports", metavar="PATH", help="Parquet position reports to add"
    )
    store_parser.add_argument(
        "--revisions", metavar="PATH", help="Parquet revisions to apply"
    )
    store_parser.set_defaults(command=_update_reports)

    ledger_parser = commands.add_parser(
        "update-fines", help="bring a stored table of average-speed fines up to date"
    )
    ledger_parser.add_argument("ledger", help="folder of the fines and their sessions")
    ledger_parser.add_argument(
        "run_no", type=int, help="number of this run; repeating one changes nothing"
    )
    ledger_parser.add_argument(
        "reports", help="Parquet position reports that arrived since the previous run"
    )
    ledger_parser.set_defaults(command=_update_fines)

    repair_parser = commands.add_parser(
        "repair-tracks",
        help="write clean vehicle tracks and set faulty positions aside",
    )
    repair_parser.add_argument("reports", help="Parquet position reports")
    repair_parser.add_argument(
        "output", help="folder for the tracks and the faulty reports"
    )
    repair_parser.set_defaults(command=_repair_tracks)


def _update_reports(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    store = ReportStore(spark, args.store)
    if args.reports:
        store.add_reports(read_parquet(spark, args.reports, "position_reports"))
    if args.revisions:
        store.apply_revisions(read_parquet(spark, args.revisions, "report_revisions"))


def _update_fines(args: argparse.Namespace) -> None:
    spark = _get_spark_session()
    FineLedger(spark, args.ledger).run(
        args.run_no, read_parquet(spark, args.reports, "position_reports")
    )


def _repair_tracks(args: argparse.Namespace) -> None:
    repair_tracks(
        read_parquet(_get_spark_session(), args.reports, "position_reports"),
        args.output,
    )


def _add_queries(commands: argparse._SubParsersAction) -> None:
    query_parser = commands.add_parser(
        "query", help="run a ready-made query and write its result as Parquet"
    )
    query_parser.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see the command `list`"
    )
    query_parser.add_argument("data_dir", help="folder of the Parquet tables")
    query_parser.add_argument(
        "output", help="folder for the result; must not exist yet"
    )
    query_parser.set_defaults(command=_run_query)
    commands.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )


def _run_query(args: argparse.Namespace) -> None:
    catalog()[args.name].run(_get_spark_session(), args.data_dir).write.parquet(
        args.output
    )


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:30}{query.summary}")


def _build_path_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("input", help="file, folder or glob of report lines")
    parser.add_argument("output", help="folder for the results")
    return parser


def _build_trigger_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--max-files", type=int, metavar="N", help="most files to take into one batch"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--interval",
        help='keep running, with a batch every INTERVAL, such as "10 seconds"',
    )
    mode_group.add_argument(
        "--final",
        action="store_true",
        help="no more files will come: close all that is still open",
    )
    return parser


def _build_rule_parser() -> argparse.ArgumentParser:
    defaults = Rules()
    parser = argparse.ArgumentParser(add_help=False)
    rules_group = parser.add_argument_group("rules")

    def add_option(
        flag: str, default: object, help_text: str, **kwargs: object
    ) -> None:
        rules_group.add_argument(
            flag, default=default, help=f"{help_text} (default: %(default)s)", **kwargs
        )

    segments = [defaults.zone.first_seg, defaults.zone.last_seg]
    add_option(
        "--speed-limit",
        defaults.speed_limit,
        "highest lawful speed",
        type=int,
        metavar="MPH",
    )
    add_option(
        "--zone",
        segments,
        "segments under average-speed control",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
    )
    add_option(
        "--avg-limit",
        defaults.zone.avg_limit,
        "highest lawful average in the zone",
        type=float,
        metavar="MPH",
    )
    add_option(
        "--gap",
        defaults.zone.gap_s,
        "longest silence within one crossing",
        type=int,
        metavar="SECONDS",
    )
    add_option(
        "--run-length",
        defaults.stop.run_length,
        "stopped reports that make an alert",
        type=int,
        metavar="N",
    )
    add_option(
        "--span",
        defaults.stop.span_s,
        "time that those reports must span",
        type=int,
        metavar="SECONDS",
    )
    return parser


def _rules_from_args(args: argparse.Namespace) -> Rules:
    return Rules(
        args.speed_limit,
        ZoneRule(*args.zone, args.avg_limit, args.gap),
        RunRule(args.run_length, args.span),
    )
