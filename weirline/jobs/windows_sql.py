"""DuckDB SQL reference queries for the expected output of the window jobs."""

from weirline.jobs.shared_sql import ARRIVAL_ORDER_SQL, RECORDS_CTE, floor_to, epoch_ms


def _windowed_records_cte(
    clock: str = "PARTITION BY category", grace_ms: int = 0
) -> str:
    """Build the CTEs ``timed`` (records with their window and stream time) and ``counts`` (on-time window counts)."""
    return f"""{RECORDS_CTE},
timed AS (
    SELECT *, window_start_ms + 4000 AS window_end_ms, window_start_ms + 4000 + {grace_ms} <= stream_time_ms AS late
    FROM (
        SELECT *, {floor_to("created_ms", 4000)} AS window_start_ms,
            max(created_ms) OVER ({clock} ORDER BY {ARRIVAL_ORDER_SQL}) AS stream_time_ms
        FROM records WHERE category IS NOT NULL
    )
),
counts AS (
    SELECT category, window_start_ms, window_end_ms, count(*) AS cnt,
        first(created_ms ORDER BY {ARRIVAL_ORDER_SQL}) + 4000 AS due_ms
    FROM timed WHERE NOT late GROUP BY ALL
)"""


SUPPRESSED_WINDOW_COUNTS = f"""
WITH {_windowed_records_cte()}
SELECT category, window_start_ms, window_end_ms, cnt,
    '********* ' || category || ': ' || window_start_ms || ' - ' || window_end_ms || ': ' || cnt AS log_line
FROM counts c WHERE due_ms <= (SELECT max(created_ms) FROM timed t WHERE t.category = c.category)
"""

CLOSED_WINDOW_COUNTS = f"""
WITH {_windowed_records_cte()}
SELECT c.category, window_start_ms, window_end_ms, cnt, stream_time_ms AS closed_at_ms
FROM counts c ASOF JOIN (SELECT DISTINCT category, stream_time_ms FROM timed) t
    ON c.category = t.category AND window_end_ms <= stream_time_ms
"""

GRACED_WINDOW_COUNTS = f"""
WITH {_windowed_records_cte(grace_ms=30000)}
SELECT c.category, window_start_ms, window_end_ms, cnt, stream_time_ms AS closed_at_ms
FROM counts c ASOF JOIN (SELECT DISTINCT category, stream_time_ms FROM timed) t
    ON c.category = t.category AND window_end_ms + 30000 <= stream_time_ms
"""

COUNT_CHANGELOG = f"""
WITH {_windowed_records_cte()}
SELECT partition_id, record_offset, category, window_start_ms, window_end_ms,
    row_number() OVER (PARTITION BY category, window_start_ms ORDER BY {ARRIVAL_ORDER_SQL}) AS cnt
FROM timed WHERE NOT late
"""

LATE_RECORDS = f"""
WITH {_windowed_records_cte()}
SELECT partition_id, record_offset, record_key, category, window_start_ms, stream_time_ms,
    stream_time_ms - window_end_ms AS late_by_ms
FROM timed WHERE late
"""

RESUME_COUNTS = f"""
WITH {_windowed_records_cte()}
SELECT category, window_start_ms, window_end_ms, count(*) AS cnt FROM timed GROUP BY ALL
"""

SHARED_CLOCK_WINDOW_COUNTS = f"""
WITH {_windowed_records_cte(clock="")},
times AS (SELECT DISTINCT stream_time_ms AS at_ms FROM timed)
SELECT category, window_start_ms, window_end_ms, cnt, closing.at_ms AS closed_at_ms, releasing.at_ms AS released_at_ms
FROM counts
ASOF JOIN times closing ON window_end_ms <= closing.at_ms
ASOF LEFT JOIN times releasing ON due_ms <= releasing.at_ms
"""

# Lower and upper bounds on the watermark-based count for each window closed by the input.
WATERMARK_COUNT_BOUNDS = f"""
WITH {_windowed_records_cte(clock="")}
SELECT category, window_start_ms, count(*) FILTER (WHERE NOT late) AS least_cnt, count(*) AS most_cnt
FROM timed WHERE window_end_ms <= (SELECT max(created_ms) FROM timed) GROUP BY ALL
"""

LATE_COUNT_CORRECTIONS = f"""
WITH {_windowed_records_cte()}
SELECT category, window_start_ms, count(*) FILTER (WHERE NOT late) AS old_cnt,
    count(*) FILTER (WHERE late) AS late_cnt, count(*) AS new_cnt
FROM timed GROUP BY ALL HAVING late_cnt > 0
"""

GRACE_COMPARISON = f"""
WITH {_windowed_records_cte()},
tried AS (SELECT *, unnest([0, 1, 4, 30, 300, 3600]) AS grace_seconds FROM timed)
SELECT category, grace_seconds, count(*) AS record_count, count(*) FILTER (WHERE dropped) AS dropped_count,
    count(DISTINCT window_start_ms) FILTER (WHERE dropped) AS affected_windows
FROM (SELECT *, window_end_ms + grace_seconds * 1000 <= stream_time_ms AS dropped FROM tried) GROUP BY ALL
"""

TABLE_TO_WINDOW_COUNTS = f"""
WITH counted AS (
    SELECT event_type AS category, {epoch_ms("ts")} AS at_ms FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL
),
windowed AS (SELECT category, {floor_to("at_ms", 14400000)} AS window_start_ms FROM counted)
SELECT category, window_start_ms, window_start_ms + 14400000 AS window_end_ms, count(*) AS cnt
FROM windowed WHERE window_start_ms + 14400000 <= (SELECT max(at_ms) FROM counted) GROUP BY ALL
"""
