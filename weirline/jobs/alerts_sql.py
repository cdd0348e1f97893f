"""DuckDB reference queries that define the expected output of the ticket and alert jobs."""

from weirline.jobs.shared_sql import RECORDS_CTE, floor_to

TIMER_TICKETS = f"""
WITH {RECORDS_CTE}
SELECT category, fired_ms, count(*) AS cnt
FROM (SELECT category, {floor_to("arrived_ms", 5000)} + 5000 AS fired_ms FROM records WHERE category IS NOT NULL)
WHERE fired_ms <= (SELECT max(arrived_ms) FROM records) GROUP BY ALL
"""

SILENT_CATEGORIES = f"""
WITH {RECORDS_CTE}
SELECT category, arrived_ms AS last_seen_ms, arrived_ms + 60000 AS alert_ms
FROM (SELECT DISTINCT category, arrived_ms FROM records WHERE category IS NOT NULL)
QUALIFY arrived_ms + 60000 < coalesce(
    lead(arrived_ms) OVER (PARTITION BY category ORDER BY arrived_ms), (SELECT max(arrived_ms) FROM records)
)
"""

COUNT_SPIKES = f"""
WITH {RECORDS_CTE},
timed AS (SELECT category, {floor_to("arrived_ms", 60000)} AS minute_start_ms FROM records),
minutes AS (SELECT category, minute_start_ms, count(*) AS cnt FROM timed WHERE category IS NOT NULL GROUP BY ALL),
judged AS (
    SELECT m.*, coalesce(sum(b.cnt), 0) AS total, 30 * coalesce(sum(b.cnt * b.cnt), 0) AS squares
    FROM minutes m LEFT JOIN minutes b ON b.category = m.category
        AND b.minute_start_ms >= m.minute_start_ms - 1800000 AND b.minute_start_ms < m.minute_start_ms
    WHERE m.minute_start_ms >= (SELECT min(minute_start_ms) FROM timed) + 1800000
    GROUP BY ALL
)
SELECT category, minute_start_ms, cnt, total / 30 AS baseline_mean, sqrt(squares - total * total) / 30 AS baseline_sd
FROM judged
WHERE cnt >= 5 AND 30 * cnt > total AND (30 * cnt - total) * (30 * cnt - total) > 9 * (squares - total * total)
"""
