"""Streaming jobs that append their results to files, exactly once across restarts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from milepost.detectors import speed_fines
from milepost.detectors.multi_zone import join_reports_to_zones
from milepost.detectors.stops import ALERT_SCHEMA, filter_stopped_reports
from milepost.detectors.zone import filter_zone_reports
from milepost.functions.clock import delay
from milepost.functions.columns import all_not_null
from milepost.rules import MAX_DELAY_S, SPEED_LIMIT, TRAFFIC_WINDOW_S, RunRule, ZoneRule
from milepost.schema import ARRIVAL_ORDER, SPOT
from milepost.session import cached
from milepost.sources.report_lines import diagnose_invalid_lines, parse_reports
from milepost.streaming import windows
from milepost.streaming.arrivals import StopWindowBatch
from milepost.streaming.run import StreamRun
from milepost.streaming.segment_traffic import TRAFFIC_SCHEMA, advance_segment_traffic


def start_ingest(lines: DataFrame, run: StreamRun) -> list[StreamingQuery]:
    """Append parsed lines to `reports` and invalid lines, unchanged, to `rejected`. Other columns pass through."""
    return [
        run.append(parse_reports(lines), "reports"),
        run.append(diagnose_invalid_lines(lines), "rejected"),
    ]


def start_speed_fines(
    reports: DataFrame, run: StreamRun, speed_limit: int = SPEED_LIMIT
) -> list[StreamingQuery]:
    """Append radar fines to `speed_fines`. The query is stateless, so no report is dropped as late."""
    return [run.append(speed_fines(reports, speed_limit), "speed_fines")]


def start_avg_speed_fines(
    reports: DataFrame, run: StreamRun, zone: ZoneRule = ZoneRule(), delay_s: int = 0
) -> list[StreamingQuery]:
    """Append fines to `avg_speed_fines` as sessions close. Reports may be up to `delay_s` out of order."""
    watermarked = run.watermarked(filter_zone_reports(reports, zone), delay_s)
    return [run.append(windows.avg_speed_fines(watermarked, zone), "avg_speed_fines")]


def start_multi_zone_fines(
    reports: DataFrame, run: StreamRun, zones: DataFrame, delay_s: int = 0
) -> list[StreamingQuery]:
    """Append fines for every zone in `zones` to `multi_zone_fines`. Reports may be up to `delay_s` out of order."""
    watermarked = run.watermarked(join_reports_to_zones(reports, zones), delay_s)
    return [run.append(windows.multi_zone_fines(watermarked), "multi_zone_fines")]


def start_silent_in_zone(
    reports: DataFrame, run: StreamRun, zone: ZoneRule = ZoneRule(), delay_s: int = 0
) -> list[StreamingQuery]:
    """Append vehicles that stop reporting to `silent_in_zone`. Reports may be up to `delay_s` out of order."""
    return [
        run.append(
            windows.silent_in_zone(run.watermarked(reports, delay_s), zone),
            "silent_in_zone",
        )
    ]


def start_accidents(
    reports: DataFrame, run: StreamRun, rule: RunRule = RunRule()
) -> list[StreamingQuery]:
    """Append alerts to `accidents` immediately, processing reports in arrival order.

    Batches must be ordered by `arrived_s`, then `report_id`. No report is dropped as late.
    """
    run.declare("accidents", ALERT_SCHEMA)

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        write_alerts = partial(run.append_batch, name="accidents", batch_no=batch_no)
        with cached(batch) as stopped:
            StopWindowBatch(run, stopped, batch_no).advance(
                ARRIVAL_ORDER, rule, write_alerts
            )

    return [
        run.for_each_batch(
            filter_stopped_reports(reports).drop("lane"), "accidents", process_batch
        )
    ]


def start_reordered_accidents(
    reports: DataFrame,
    run: StreamRun,
    rule: RunRule = RunRule(),
    max_delay_s: int = MAX_DELAY_S,
) -> list[StreamingQuery]:
    """Append alerts to `reordered_accidents`, waiting for delayed reports to process them in event-time order."""
    stopped = run.watermarked(
        _filter_on_time_reports(filter_stopped_reports(reports), max_delay_s),
        _watermark_delay_s(max_delay_s),
    )
    return [run.append(windows.accident_alerts(stopped, rule), "reordered_accidents")]


def start_segment_traffic(
    reports: DataFrame,
    run: StreamRun,
    window_s: int = TRAFFIC_WINDOW_S,
    max_delay_s: int = MAX_DELAY_S,
) -> list[StreamingQuery]:
    """Append each segment's window aggregates to `segment_traffic` once no on-time report can change them."""
    run.declare("segment_traffic", TRAFFIC_SCHEMA)
    valid_reports = run.until_end(
        _filter_on_time_reports(reports.filter(all_not_null(*SPOT)), max_delay_s)
    )
    process_batch = partial(
        advance_segment_traffic,
        run,
        window_s=window_s,
        delay_s=_watermark_delay_s(max_delay_s),
    )
    return [run.for_each_batch(valid_reports, "segment_traffic", process_batch)]


def _filter_on_time_reports(reports: DataFrame, max_delay_s: int) -> DataFrame:
    """Keep reports whose event time and arrival time differ by at most `max_delay_s`."""
    return reports.filter(F.abs(delay()) <= max_delay_s)


def _watermark_delay_s(max_delay_s: int) -> int:
    """Return the watermark delay needed to keep every on-time report.

    The maximum event time may come from a clock that runs ahead and the next report may be delayed, so a
    stream in arrival order can be out of event-time order by up to twice `max_delay_s`.
    """
    return 2 * max_delay_s
