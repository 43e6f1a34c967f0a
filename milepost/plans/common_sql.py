"""Shared DuckDB common table expressions (CTEs) for the detectors, used to compose the reference SQL.

Each reads from a relation named `reports` or from the other CTEs that it references.
"""

REPORTS_CTE = "reports AS (SELECT * FROM position_reports)"

HAS_SPOT = (
    "xway IS NOT NULL AND dir IS NOT NULL AND seg IS NOT NULL AND pos IS NOT NULL"
)

DAY_NO = "floor(time_s / 86400)::INT"

# `faults` has one row per invalid field; `reports` has the parsed lines with no invalid fields.
PARSED_REPORTS_CTE = """
line_fields AS (
  SELECT line_id, field_no::INT AS field_no, string_split(line, ',')[field_no] AS field
  FROM report_lines, range(1, 9) AS numbers(field_no)
), faults AS (
  SELECT * FROM (
    SELECT line_id, field_no,
           CASE WHEN field IS NULL THEN 'missing'
                WHEN field = '' THEN 'empty'
                WHEN NOT regexp_full_match(field, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN try_cast(field AS INT) IS NULL THEN 'out_of_range' END AS reason
    FROM line_fields)
  WHERE reason IS NOT NULL
), reports AS (
  SELECT line_id, file_id, n[1] AS time_s, n[2] AS vid, n[3] AS spd, n[4] AS xway,
         n[5] AS lane, n[6] AS dir, n[7] AS seg, n[8] AS pos
  FROM (SELECT *, try_cast(string_split(line, ',')[1:8] AS INT[]) AS n FROM report_lines)
  WHERE line_id NOT IN (SELECT line_id FROM faults)
)"""

# Aggregate expressions for the start time, end time and average speed of a group of reports.
PASS_COLUMNS = """min(time_s) AS time1, max(time_s) AS time2,
         ((max(pos)::BIGINT - min(pos))::FLOAT / (max(time_s)::BIGINT - min(time_s))::FLOAT)::FLOAT::DOUBLE
           * 2.23694e0 AS mph,
         floor(mph * 1e4 + 5e-1) / 1e4 AS avg_spd"""


def numbered_sessions_sql(
    source: str, keys: str = "vid, xway, dir", gap_s: str = "120"
) -> str:
    """Return a subquery that sessionizes `source`, adding a `session_no` per key."""
    return f"""(
  SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY time_s RANGE UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, CASE WHEN time_s::BIGINT - lag(time_s) OVER (PARTITION BY {keys} ORDER BY time_s) <= {gap_s}
                       THEN 0 ELSE 1 END AS opens
        FROM {source})
)"""


def zone_control_sql(keys: str = "vid, xway, dir", gap_s: str = "120") -> str:
    """Return the CTEs `zone_reports` (with `session_no`), `passes` and `fines`."""
    return f"""
zone_reports AS {numbered_sessions_sql(f"reports WHERE seg BETWEEN 52 AND 56 AND {HAS_SPOT}", keys, gap_s)},
passes AS (
  SELECT {keys}, session_no, {PASS_COLUMNS},
         max(spd) AS max_spd, count(*) FILTER (spd > 90) AS radar_fines
  FROM zone_reports GROUP BY {keys}, session_no
  HAVING min(seg) = 52 AND max(seg) = 56 AND min(time_s) < max(time_s)
), fines AS (SELECT * FROM passes WHERE mph > 60)"""


FINES_CTE = zone_control_sql()


def accident_reporter_sql(order: str = "time_s") -> str:
    """Return the CTEs `frames` (one window frame per stopped report) and `alerts`."""
    return f"""
frames AS (
  SELECT vid, xway, dir, seg, pos, (count(*) OVER frame)::INT AS n_reports,
         min(time_s) OVER frame AS time1, max(time_s) OVER frame AS time2
  FROM reports WHERE spd = 0 AND {HAS_SPOT}
  WINDOW frame AS (PARTITION BY vid, xway, dir, seg, pos ORDER BY {order} ROWS 3 PRECEDING)
), alerts AS (
  SELECT time1, time2, vid, xway, seg, dir, pos FROM frames WHERE n_reports = 4 AND time2::BIGINT - time1 = 90
)"""


ALERTS_CTE = accident_reporter_sql()


def chained_alerts_sql(keys: str) -> str:
    """Return a subquery that gives each key's overlapping or touching `alerts` the same `chain_no`."""
    return f"""(
  SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY time1 RANGE UNBOUNDED PRECEDING) AS chain_no
  FROM (SELECT *, CASE WHEN time1 <= lag(time2) OVER (PARTITION BY {keys} ORDER BY time1) THEN 0 ELSE 1 END AS opens
        FROM alerts)
)"""


ACCIDENTS_CTE = f"""{ALERTS_CTE},
accidents AS (
  SELECT vid, xway, dir, seg, pos, min(time1) AS start_s, max(time2) AS end_s, count(*) AS n_alerts,
         row_number() OVER (ORDER BY vid, xway, dir, seg, pos, chain_no) AS id
  FROM {chained_alerts_sql("vid, xway, dir, seg, pos")}
  GROUP BY vid, xway, dir, seg, pos, chain_no
)"""

# Computes connected `components (id, component)` from `nodes (id)` and `edges (a, b)`.
# Each edge must be listed in both directions.
COMPONENTS_CTE = """
reachable(id, other) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT b, other FROM reachable JOIN edges ON a = id WHERE other < b
), components AS (SELECT id, min(other) AS component FROM reachable GROUP BY id)"""
