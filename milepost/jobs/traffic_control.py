"""Traffic control job: read text files of reports and write fines and alerts as CSV."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.detectors import accident_alerts, avg_speed_fines, speed_fines
from milepost.detectors.radar import is_speeding
from milepost.detectors.stops import detect_ordered_accident_alerts, is_stopped
from milepost.detectors.zone import in_zone
from milepost.functions.columns import any_of, all_not_null
from milepost.rules import Rules
from milepost.session import run_concurrently
from milepost.sources.report_lines import LINE_ORDER, validate_lines, read_lines
from milepost.sources.results import read_csv, replacing_results, write_csv
from milepost.sources.scratch import temporary_table

REJECTED_FOLDER = "rejected"


@dataclass(frozen=True)
class ResultSpec:
    """Specification of one CSV output: its schema, its input filter (`needs`) and the detector that produces it."""

    kind: str
    schema: str
    needs: Callable[[Rules], Column]
    detect: Callable[[DataFrame, Rules], DataFrame]
    needs_line_order: bool = False

    @property
    def file_name(self) -> str:
        return f"{self.kind}.csv"

    def read(self, spark: SparkSession, output_folder: str) -> DataFrame:
        return read_csv(spark, f"{output_folder}/{self.file_name}", self.schema)


SPEED_FINES = ResultSpec(
    kind="speedfines",
    schema="time_s int, vid int, xway int, seg int, dir int, spd int",
    needs=lambda rules: is_speeding(rules.speed_limit),
    detect=lambda reports, rules: speed_fines(reports, rules.speed_limit),
)
AVG_SPEED_FINES = ResultSpec(
    kind="avgspeedfines",
    schema="time1 int, time2 int, vid int, xway int, dir int, avg_spd double",
    needs=lambda rules: in_zone(rules.zone),
    detect=lambda reports, rules: avg_speed_fines(reports, rules.zone),
)
ACCIDENTS = ResultSpec(
    kind="accidents",
    schema="time1 int, time2 int, vid int, xway int, seg int, dir int, pos int",
    needs=lambda rules: is_stopped(),
    detect=lambda reports, rules: accident_alerts(reports, rules.stop),
)
ALL_RESULTS = (SPEED_FINES, AVG_SPEED_FINES, ACCIDENTS)

# Alternative to `ACCIDENTS` that detects runs in line order, so out-of-order input can cause missed or false alerts.
ACCIDENTS_IN_FILE_ORDER = replace(
    ACCIDENTS,
    detect=lambda reports, rules: detect_ordered_accident_alerts(
        reports, LINE_ORDER, rules.stop
    ),
    needs_line_order=True,
)


def require_paths(input_path: str, output_folder: str) -> None:
    if not input_path or not output_folder:
        raise ValueError("both an input path and an output folder are required")


def parse_or_reject_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each valid `line` into its eight report fields, and keep the raw text of invalid lines in `rejected`."""
    rejected = F.when(F.col("report").isNull(), F.col("line")).alias("rejected")
    return validate_lines(lines, strict).select(
        *lines.drop("line").columns, "report.*", rejected
    )


def is_needed(results: Sequence[ResultSpec], rules: Rules) -> Column:
    """Return a predicate for the `parse_or_reject_lines` rows that are rejected or needed by any of the results."""
    return all_not_null("rejected") | any_of(result.needs(rules) for result in results)


def run_traffic_control(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    results: Sequence[ResultSpec] = ALL_RESULTS,
    *,
    rules: Rules = Rules(),
    strict: bool = False,
    single_file: bool = False,
) -> None:
    """Write the selected results for the report lines under `input_path`, overwriting previous output.

    The input is read and parsed once, regardless of the number of results. Invalid lines are written unchanged to
    `<output_folder>/rejected`. Previous results are replaced only after all new ones have been written.

    Args:
        strict: Fail on an invalid line instead of rejecting it.
        single_file: Write each result as a single file instead of a folder of part files.
    """
    require_paths(input_path, output_folder)
    lines = read_lines(
        spark, input_path, numbered=any(result.needs_line_order for result in results)
    )
    filtered = (
        parse_or_reject_lines(lines, strict)
        .filter(is_needed(results, rules))
        .drop("lane")
    )
    output_names = [*(result.file_name for result in results), REJECTED_FOLDER]
    with replacing_results(
        spark, output_folder, output_names
    ) as staging, temporary_table(filtered, "reports") as reports:

        def write_result(result: ResultSpec) -> None:
            write_csv(
                result.detect(reports, rules),
                f"{staging}/{result.file_name}",
                single_file,
            )

        write_rejected = partial(
            reports.select("rejected").dropna().write.text,
            f"{staging}/{REJECTED_FOLDER}",
        )
        run_concurrently(
            spark,
            *[partial(write_result, result) for result in results],
            write_rejected,
        )


def read_results(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read and union all three results. `kind` identifies a row's source file; columns that file lacks are null."""
    result_dfs = [
        result.read(spark, output_folder)
        .withColumnRenamed("time_s", "time1")
        .withColumn("kind", F.lit(result.kind))
        for result in ALL_RESULTS
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
    )
    return combined.select(
        "kind", "time1", "time2", "vid", "xway", "seg", "dir", "spd", "pos", "avg_spd"
    )
