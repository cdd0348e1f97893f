"""DuckDB reference queries for the consumer offset jobs."""

from weirline.jobs.shared_sql import epoch_ms

GROUP_OFFSETS = f"""
SELECT group_name, topic, partition_id, last(next_offset ORDER BY committed_at, commit_id) AS next_offset,
    max({epoch_ms("committed_at")}) AS committed_ms, max(next_offset) AS highest_offset, count(*) AS commit_count
FROM offset_commits GROUP BY ALL
"""

COMMIT_REWINDS = f"""
SELECT commit_id, group_name, topic, partition_id, {epoch_ms("committed_at")} AS committed_ms, next_offset,
    lag(next_offset) OVER (PARTITION BY group_name, topic, partition_id ORDER BY committed_at, commit_id)
        - next_offset AS rewound_offsets
FROM offset_commits QUALIFY rewound_offsets > 0
"""

CONSUMER_LAG = f"""
WITH records AS (
    SELECT 'input_records' AS topic, partition_id, record_offset, arrived_at FROM input_records
    UNION SELECT 'dead_letters', partition_id, record_offset, arrived_at FROM dead_letters
)
SELECT group_name, topic, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
    count(*) FILTER (WHERE record_offset >= next_offset) AS lag_records,
    min({epoch_ms("arrived_at")}) FILTER (WHERE record_offset >= next_offset) AS oldest_waiting_ms
FROM ({GROUP_OFFSETS}) LEFT JOIN records USING (topic, partition_id) GROUP BY ALL
"""

START_POSITIONS = """
WITH records AS (SELECT DISTINCT partition_id, record_offset, arrived_at FROM input_records),
readers AS (SELECT *, unnest((SELECT list(DISTINCT partition_id) FROM records)) AS partition_id FROM consumer_groups),
choices AS (
    SELECT *,
        (SELECT last(next_offset ORDER BY committed_at, commit_id) FROM offset_commits c
         WHERE c.group_name = g.group_name AND c.topic = 'input_records' AND c.partition_id = g.partition_id
            AND committed_at <= started_at) AS saved,
        (SELECT min(record_offset) FROM records r WHERE r.partition_id = g.partition_id) AS earliest,
        (SELECT max(record_offset) + 1 FROM records r
         WHERE r.partition_id = g.partition_id AND arrived_at < started_at) AS latest
    FROM readers g
),
starts AS (
    SELECT group_name, partition_id,
        CASE WHEN saved IS NOT NULL THEN 'saved' WHEN reset_policy = 'earliest' THEN 'earliest' ELSE 'latest' END
            AS origin,
        coalesce(saved, if(reset_policy = 'earliest', earliest, latest), earliest) AS start_offset
    FROM choices
)
SELECT *, (SELECT count(*) FROM records r WHERE r.partition_id = s.partition_id AND record_offset >= start_offset)
    AS records_read
FROM starts s
"""

OFFSET_GAPS = f"""
SELECT partition_id, gap_start, record_offset - 1 AS gap_end, record_offset - gap_start AS missing_count,
    {epoch_ms("arrived_at")} AS resumed_ms
FROM (
    SELECT *, lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) + 1 AS gap_start
    FROM input_records
)
WHERE gap_start < record_offset
"""
