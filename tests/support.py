"""Test helpers for building small inputs and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from milepost.schema import SEGMENT_M, TABLE_SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}
_report_ids = count(1)


def make_report(time_s, vid=1, *, spd=50, xway=0, lane=1, dir=0, pos=1000, **overrides):
    """Build a position report, defaulting to a unique ID, the segment derived from `pos`, and no arrival delay."""
    seg = None if pos is None else pos // SEGMENT_M
    values = dict(
        time_s=time_s, vid=vid, spd=spd, xway=xway, lane=lane, dir=dir, seg=seg, pos=pos
    )
    return {"report_id": next(_report_ids), **values, "arrived_s": time_s, **overrides}


def make_standstill(times, vid=1, **overrides):
    return [make_report(time_s, vid, spd=0, **overrides) for time_s in times]


def make_speeding_crossing(start_s, vid=1, seconds=100, **overrides):
    """Build the entry and exit reports of a vehicle crossing the default zone well above the speed limit."""
    return [
        make_report(start_s, vid, pos=279_000, **overrides),
        make_report(start_s + seconds, vid, pos=296_000, **overrides),
    ]


def make_arrow_table(rows, schema):
    """Build an Arrow table from dict or tuple rows and a flat DDL schema string."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def table(spark, rows, name="position_reports"):
    return make_df(spark, rows, TABLE_SCHEMAS[name])


def write_tables(data_dir, **rows_by_table):
    """Write every table to `data_dir` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return conn


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_rows(actual, expected):
    assert to_multiset(actual) == to_multiset(expected)


def get_executed_plan(df):
    """Run the query and return its final physical plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def prefetch_results(request, test_func, compute):
    """Submit `compute` for each selected case of `test_func` and yield a dict of the futures.

    Keys are tuples of parameter values, ordered alphabetically by parameter name.
    Cases run concurrently in a small thread pool because small queries spend most of their time waiting.
    """
    cases = [
        dict(sorted(item.callspec.params.items()))
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(4)
    yield {tuple(case.values()): pool.submit(compute, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def forget_last_commit(checkpoint_root):
    """Delete each query's latest checkpoint commit to simulate a crash after the last batch was written."""
    for commits_dir in checkpoint_root.glob("*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)
        latest_commit.unlink()


def create_session_with_settings(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def count_tasks_per_stage(spark, job_group):
    """Return the completed task count for each stage of a job group that ran tasks, ordered by stage ID."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = map(tracker.getStageInfo, sorted(stage_ids))
    return [
        info.numCompletedTasks
        for info in stage_infos
        if info and info.numCompletedTasks
    ]
