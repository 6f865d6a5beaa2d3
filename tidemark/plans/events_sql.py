"""Reference SQL (DuckDB) for the event-line jobs, over views named like the tables.

These state the rules directly: the watermark is a running maximum over
arrivals in ``seq`` order, and a window's closing arrival is the first one
whose watermark reaches ``end - 1 ms`` (found with an ASOF join on the
monotone watermark).  Times are epoch milliseconds until the final select.
"""

from __future__ import annotations

_ARRIVALS = """
arrivals AS (
    SELECT seq, any_value(file_name) AS file_name, any_value(line_no) AS line_no,
           any_value(arrived_at) AS arrived_at, any_value(value) AS value
    FROM event_lines GROUP BY seq
),
split AS (
    SELECT *, instr(value, ' ') AS sp, split_part(value, ' ', 1) AS head,
           substr(value, instr(value, ' ') + 1) AS rest
    FROM arrivals
),
parsed AS (
    SELECT seq, file_name, line_no, arrived_at, value,
           coalesce(sp > 0 AND regexp_full_match(head, '-?[0-9]+')
                    AND try_cast(head AS BIGINT) IS NOT NULL
                    AND rtrim(rest, ' ') <> '', false) AS valid,
           try_cast(head AS BIGINT) AS ms,
           split_part(rest, ' ', 1) AS key
    FROM split
),
valid AS (SELECT seq, ms, key, arrived_at FROM parsed WHERE valid)
"""

_REPLAY = """
rv AS (SELECT r.*, v.* FROM rules r CROSS JOIN valid v),
traced AS (
    SELECT *,
        CASE WHEN markers IS NOT NULL THEN
                 max(CASE WHEN list_contains(markers, key) THEN ms END)
                     OVER (PARTITION BY rule_name ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             WHEN m0 IS NULL THEN
                 max(ms) OVER (PARTITION BY rule_name ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - d - 1
             ELSE greatest(max(ms) OVER (PARTITION BY rule_name ORDER BY seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), m0) - d - 1
        END AS wm
    FROM rv
),
firsts AS (
    SELECT rule_name, wm, min(seq) AS first_seq FROM traced WHERE wm IS NOT NULL
    GROUP BY rule_name, wm
),
wins AS (
    SELECT DISTINCT rule_name, w, d, m0, markers, ms - ((ms % w) + w) % w AS ws FROM rv
),
closing AS (
    SELECT wins.rule_name, wins.w, wins.ws,
           (wins.markers IS NULL AND wins.m0 IS NOT NULL
            AND wins.m0 - wins.d - 1 >= wins.ws + wins.w - 1) AS pre_closed,
           firsts.first_seq
    FROM wins ASOF LEFT JOIN firsts
      ON wins.rule_name = firsts.rule_name AND wins.ws + wins.w - 1 <= firsts.wm
),
classes AS (
    SELECT rv.rule_name, rv.w, rv.seq, rv.ms, rv.key, rv.arrived_at, c.ws,
           CASE WHEN c.pre_closed THEN 'late'
                WHEN c.first_seq IS NULL THEN 'pending'
                WHEN rv.seq <= c.first_seq THEN 'emitted'
                ELSE 'late' END AS status,
           CASE WHEN c.pre_closed THEN NULL ELSE c.first_seq END AS close_seq
    FROM rv JOIN closing c
      ON c.rule_name = rv.rule_name AND c.ws = rv.ms - ((rv.ms % rv.w) + rv.w) % rv.w
)
"""


def _rule(name: str, w: int, d: int | None, m0: int | None, markers: tuple[str, ...] | None) -> str:
    def lit(x):
        return "NULL::BIGINT" if x is None else f"{int(x)}::BIGINT"

    mk = "NULL::VARCHAR[]" if markers is None else "[" + ", ".join(f"'{m}'" for m in markers) + "]"
    return (
        f"rules AS (SELECT '{name}' AS rule_name, {lit(w)} AS w, {lit(d or 0)} AS d, "
        f"{lit(m0)} AS m0, {mk} AS markers)"
    )


_BOUNDED = _rule("bounded", 10_000, 3_000, None, None)
_SEEDED = _rule("seeded", 10_000, 3_000, 0, None)
_MARKERS = _rule("punctuated", 10_000, None, None, ("a", "b"))
_CONFIGURED = """rules AS (
    SELECT rule_name, window_ms AS w, coalesce(delay_ms, 0) AS d, initial_max_ms AS m0, markers
    FROM watermark_rules
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def _windows_of(rules: str, statuses: str) -> str:
    return _with(_ARRIVALS, rules, _REPLAY) + f"""
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + w) AS window_end, key, count(*) AS count
FROM classes WHERE status IN ({statuses}) GROUP BY ws, w, key
"""


def _late_of(rules: str) -> str:
    return _with(_ARRIVALS, rules, _REPLAY) + """
SELECT seq, epoch_ms(ms) AS event_time, key, epoch_ms(ws) AS window_start, close_seq
FROM classes WHERE status = 'late'
"""


def _classes_of(rules: str) -> str:
    return _with(_ARRIVALS, rules, _REPLAY) + """
SELECT seq, epoch_ms(ms) AS event_time, key, epoch_ms(ws) AS window_start, status, close_seq
FROM classes
"""


PARSE_EVENT_LINES_SQL = _with(_ARRIVALS) + """
SELECT seq, epoch_ms(ms) AS event_time, key FROM valid
"""

EVENT_LINE_REJECTS_SQL = _with(_ARRIVALS) + """
SELECT seq, file_name, line_no, value FROM parsed WHERE NOT valid
"""

TUMBLING_COUNT_SQL = _with(_ARRIVALS) + """
SELECT epoch_ms(ms - ((ms % 10000) + 10000) % 10000) AS window_start,
       epoch_ms(ms - ((ms % 10000) + 10000) % 10000 + 10000) AS window_end,
       key, count(*) AS count
FROM valid GROUP BY 1, 2, 3
"""

EVENT_KEY_COUNTS_SQL = _with(_ARRIVALS) + """
SELECT key, count(*) AS count FROM valid GROUP BY key
"""

EVENT_SESSIONS_SQL = _with(_ARRIVALS) + """,
gaps AS (
    SELECT key, ms, ms::HUGEINT - lag(ms) OVER (PARTITION BY key ORDER BY ms) AS gap FROM valid
),
numbered AS (
    SELECT key, ms, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000)
                        OVER (PARTITION BY key ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session
    FROM gaps
)
SELECT key, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS count FROM numbered GROUP BY key, session
"""
BOUNDED_WINDOWS_SQL = _windows_of(_BOUNDED, "'emitted'")
BOUNDED_LATE_ROWS_SQL = _late_of(_BOUNDED)
BOUNDED_PENDING_WINDOWS_SQL = _windows_of(_BOUNDED, "'pending'")
BOUNDED_WINDOWS_FLUSHED_SQL = _windows_of(_BOUNDED, "'emitted', 'pending'")
SEEDED_WINDOWS_SQL = _windows_of(_SEEDED, "'emitted'")
SEEDED_LATE_ROWS_SQL = _late_of(_SEEDED)
SEEDED_PENDING_WINDOWS_SQL = _windows_of(_SEEDED, "'pending'")
MARKER_WINDOWS_SQL = _windows_of(_MARKERS, "'emitted'")
MARKER_LATE_ROWS_SQL = _late_of(_MARKERS)
MARKER_PENDING_WINDOWS_SQL = _windows_of(_MARKERS, "'pending'")
MARKER_WINDOWS_FLUSHED_SQL = _windows_of(_MARKERS, "'emitted', 'pending'")
ARRIVAL_CLASSES_SQL = _classes_of(_BOUNDED)
MARKER_ARRIVAL_CLASSES_SQL = _classes_of(_MARKERS)
RESULTS_ROUNDTRIP_SQL = BOUNDED_WINDOWS_SQL
# Only arrivals that are not dated ahead move the watermark.
CLOCK_GUARDED_WINDOWS_SQL = BOUNDED_WINDOWS_SQL.replace(
    "max(ms)", "max(CASE WHEN ms <= epoch_ms(arrived_at) THEN ms END)"
)

WINDOW_CLOSERS_SQL = _with(_ARRIVALS, _BOUNDED, _REPLAY) + """
SELECT epoch_ms(c.ws) AS window_start, epoch_ms(c.ws + c.w) AS window_end,
       c.first_seq AS close_seq, epoch_ms(v.ms) AS close_event_time
FROM closing c LEFT JOIN valid v ON v.seq = c.first_seq
"""

MARKER_WINDOW_CLOSERS_SQL = _with(_ARRIVALS, _MARKERS, _REPLAY) + """
SELECT epoch_ms(c.ws) AS window_start, epoch_ms(c.ws + c.w) AS window_end,
       c.first_seq AS close_seq, v.key AS close_key
FROM closing c LEFT JOIN valid v ON v.seq = c.first_seq
"""

BOUNDED_WATERMARK_TRACE_SQL = _with(_ARRIVALS) + """
SELECT seq, epoch_ms(ms) AS event_time,
       max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 3000 - 1
           AS watermark_ms
FROM valid
"""

MARKER_WATERMARK_TRACE_SQL = _with(_ARRIVALS) + """
SELECT seq, key,
       max(CASE WHEN key IN ('a', 'b') THEN ms END)
           OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark_ms
FROM valid
"""

LATE_SHARE_BY_KEY_SQL = _with(_ARRIVALS, _BOUNDED, _REPLAY) + """
SELECT key, count(*) FILTER (WHERE status = 'emitted') AS emitted,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'pending') AS pending
FROM classes GROUP BY key
"""

LATE_SHARE_BY_HOUR_SQL = _with(_ARRIVALS, _BOUNDED, _REPLAY) + """
SELECT epoch_ms((epoch_us(p.arrived_at) // 3600000000) * 3600000) AS hour_start,
       count(*) AS arrivals,
       count(*) FILTER (WHERE NOT p.valid) AS invalid,
       count(*) FILTER (WHERE c.status = 'late') AS late
FROM parsed p LEFT JOIN classes c ON c.seq = p.seq
GROUP BY 1
"""

EVENT_LAG_BY_KEY_SQL = _with(_ARRIVALS) + """
SELECT key, count(*) AS arrivals, max(epoch_us(arrived_at) // 1000 - ms) AS max_lag_ms,
       count(*) FILTER (WHERE epoch_us(arrived_at) // 1000 - ms > 3000) AS behind_3s
FROM valid GROUP BY key
"""

WINDOWS_BY_RULE_SQL = _with(_ARRIVALS, _CONFIGURED, _REPLAY) + """
SELECT rule_name, epoch_ms(ws) AS window_start, epoch_ms(ws + w) AS window_end, key,
       count(*) AS count
FROM classes WHERE status = 'emitted' GROUP BY rule_name, ws, w, key
"""

LATE_ROWS_BY_RULE_SQL = _with(_ARRIVALS, _CONFIGURED, _REPLAY) + """
SELECT rule_name, count(*) FILTER (WHERE status = 'emitted') AS emitted,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'pending') AS pending
FROM classes GROUP BY rule_name
"""

LATE_SHARE_BY_RULE_AND_HOUR_SQL = _with(_ARRIVALS, _CONFIGURED, _REPLAY) + """
SELECT rule_name, epoch_ms((epoch_us(arrived_at) // 3600000000) * 3600000) AS hour_start,
       count(*) AS valid_arrivals, count(*) FILTER (WHERE status = 'late') AS late
FROM classes GROUP BY 1, 2
"""

WINDOW_CORRECTIONS_SQL = _with(_ARRIVALS, _BOUNDED, _REPLAY) + """
SELECT epoch_ms(ws) AS window_start, epoch_ms(ws + w) AS window_end, key,
       count(*) FILTER (WHERE status = 'emitted') AS published_count,
       count(*) AS complete_count
FROM classes WHERE status <> 'pending' GROUP BY ws, w, key
HAVING count(*) > count(*) FILTER (WHERE status = 'emitted')
"""

DELAY_FOR_LATE_SHARE_SQL = _with(_ARRIVALS) + """,
overruns AS (
    SELECT max(ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           - (ms - ((ms % 10000) + 10000) % 10000 + 10000) AS o
    FROM valid
),
candidates AS (SELECT 0 AS d UNION SELECT o + 1 FROM overruns WHERE o >= 0),
per_overrun AS (SELECT o, count(*) AS n FROM overruns WHERE o >= 0 GROUP BY o),
late AS (
    SELECT d, coalesce(sum(n), 0)::BIGINT AS late
    FROM candidates LEFT JOIN per_overrun ON o >= d GROUP BY d
)
SELECT l AS late_per_mille, min(d) AS delay_ms, max(late) AS late
FROM late, (VALUES (0), (1), (10), (20)) AS limits(l)
WHERE late * 1000 <= l * (SELECT count(*) FROM valid)
GROUP BY l
"""

_CANDIDATES = """rules AS (
    SELECT CAST(d AS VARCHAR) AS rule_name, 10000::BIGINT AS w, d::BIGINT AS d,
           NULL::BIGINT AS m0, NULL::VARCHAR[] AS markers
    FROM (VALUES (0), (1000), (3000), (10000), (60000)) AS t(d)
)"""

LATE_ROWS_BY_DELAY_SQL = _with(_ARRIVALS, _CANDIDATES, _REPLAY) + """
SELECT CAST(rule_name AS BIGINT) AS delay_ms,
       count(*) FILTER (WHERE status = 'emitted') AS emitted,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'pending') AS pending
FROM classes GROUP BY rule_name
"""

HOT_EVENT_KEYS_SQL = _with(_ARRIVALS) + """
SELECT key, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM valid GROUP BY key
QUALIFY count(*) >= sum(count(*)) OVER () * 0.01
"""
