"""Streaming traffic control job that watches a folder for new report files."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.columns import all_not_null
from milepost.jobs.traffic_control import (
    ACCIDENTS,
    ALL_RESULTS,
    AVG_SPEED_FINES,
    REJECTED_FOLDER,
    ResultSpec,
    is_needed,
    parse_or_reject_lines,
    require_paths,
)
from milepost.rules import Rules
from milepost.schema import REPORT_FIELDS
from milepost.session import run_concurrently
from milepost.sources.report_lines import STREAM_LINE_ORDER, stream_lines
from milepost.sources.scratch import temporary_table
from milepost.streaming.arrivals import StopWindowBatch
from milepost.streaming.run import StreamRun
from milepost.streaming.zone_clocks import ZoneControlBatch


def start_traffic_control(
    lines: DataFrame,
    run: StreamRun,
    results: Sequence[ResultSpec] = ALL_RESULTS,
    rules: Rules = Rules(),
    delay_s: int = 0,
) -> list[StreamingQuery]:
    """Parse each batch of `stream_lines` once, and append to the CSV results, `rejected` and `late_reports`."""

    def plan_write(
        result: ResultSpec, parsed: DataFrame, batch_no: int
    ) -> tuple[Callable[[], None], DataFrame]:
        """Return the action that appends to one result, and the reports that arrived too late for that result."""
        write_result = partial(
            run.append_batch,
            name=result.file_name,
            batch_no=batch_no,
            file_format="csv",
        )
        reports = parsed.drop("clock_s")
        late_reports = reports.limit(0)
        if result.kind == AVG_SPEED_FINES.kind:
            zone_batch = ZoneControlBatch(run, reports, batch_no, rules.zone, delay_s)
            is_final = not parsed.filter(all_not_null("clock_s")).isEmpty()
            late_reports = zone_batch.late_reports()
            action = partial(zone_batch.advance, is_final, write_result)
        elif result.needs_line_order:
            action = partial(
                StopWindowBatch(run, reports, batch_no).advance,
                STREAM_LINE_ORDER,
                rules.stop,
                write_result,
            )
        elif result.kind == ACCIDENTS.kind:
            stop_batch = StopWindowBatch(run, reports, batch_no)
            late_reports = stop_batch.take_out_overtaken()
            action = partial(stop_batch.advance, ["time_s"], rules.stop, write_result)
        else:
            action = partial(write_result, result.detect(reports, rules))
        return action, late_reports.select(
            *REPORT_FIELDS, F.lit(result.kind).alias("late_for")
        )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        validated = parse_or_reject_lines(
            batch.withColumn("line_no", F.monotonically_increasing_id())
        )
        with temporary_table(
            validated.filter(is_needed(results, rules) | all_not_null("clock_s")),
            "reports",
        ) as parsed:
            actions, late_per_result = zip(
                *(plan_write(result, parsed, batch_no) for result in results)
            )
            run_concurrently(
                run.spark,
                *actions,
                partial(
                    run.append_batch,
                    parsed.select("rejected").dropna(),
                    REJECTED_FOLDER,
                    batch_no,
                    "text",
                ),
                partial(
                    run.set_aside, reduce(DataFrame.union, late_per_result), batch_no
                ),
            )

    return [
        run.for_each_batch(
            run.until_end(lines, clock=F.lit(None)), "traffic_control", process_batch
        )
    ]


def run_stream_traffic_control(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    results: Sequence[ResultSpec] = ALL_RESULTS,
    *,
    rules: Rules = Rules(),
    delay_s: int = 0,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
    final: bool = False,
) -> None:
    """Incrementally process the files that earlier runs with this output folder have not seen.

    Fines and alerts match the batch job, except that late reports go to `late_reports` and their count is logged.
    A stopped report is late only if an earlier batch contained a newer one for the same vehicle and spot. No report
    is late for `ACCIDENTS_IN_FILE_ORDER`, which processes each batch in file name and line order.

    Args:
        delay_s: Allowed lateness for zone reports, in addition to the zone's session gap.
        interval: Trigger interval for watching the input; by default stop once the available files are processed.
        final: No more files will arrive, so close the sessions that are still open.
    """
    require_paths(input_path, output_folder)
    StreamRun(spark, output_folder, interval=interval).execute(
        partial(start_traffic_control, results=results, rules=rules, delay_s=delay_s),
        stream_lines(spark, input_path, max_files_per_batch),
        final=final,
        throttled=bool(max_files_per_batch),
    )
