"""DuckDB reference queries for the dead-letter jobs."""

from weirline.jobs.shared_sql import header_values, parsed_records_cte, decode_utf8

_CAUSES = header_values("exception cause")

DEAD_LETTER_MONITOR = f"""
WITH letters AS (SELECT DISTINCT *, {_CAUSES} AS causes FROM dead_letters),
lines AS (SELECT *, unnest(causes) AS bytes, generate_subscripts(causes, 1)::INT AS cause_no FROM letters)
SELECT *, 'got error event - ' || coalesce(record_key, 'null') || ' : ' || coalesce(record_value, 'null')
    || ' : ' || cause AS log_line
FROM (
    SELECT partition_id, record_offset, cause_no, record_key, record_value, coalesce({decode_utf8("bytes")}, '') AS cause
    FROM lines
)
"""

DEAD_LETTER_CLUSTERS = rf"""
WITH {parsed_records_cte("dead_letters")},
letters AS (
    SELECT *, if(len(causes) > 0, coalesce({decode_utf8("causes[-1]")}, ''), NULL) AS cause
    FROM (SELECT *, {_CAUSES} AS causes FROM records)
)
SELECT category,
    trim(regexp_replace(regexp_replace(cause, '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS cause_pattern,
    count(*) AS letter_count, count(DISTINCT record_key) AS key_count,
    min(arrived_ms) AS first_arrived_ms, max(arrived_ms) AS last_arrived_ms
FROM letters GROUP BY ALL
"""

DEAD_LETTER_REDRIVE = """
SELECT DISTINCT partition_id, record_offset, 'test' AS topic, record_key, record_value,
    coalesce(array_to_string([h.header_key FOR h IN headers IF h.header_key <> 'exception cause'], ','), '')
        AS header_names
FROM dead_letters letter
WHERE NOT EXISTS (
    SELECT 1 FROM dead_letters replay
    WHERE replay.partition_id = letter.partition_id AND replay.prior_offset = letter.record_offset
        AND replay.record_offset > letter.record_offset
)
"""

REPLAY_CHAINS = """
WITH RECURSIVE letters AS (SELECT DISTINCT partition_id, record_offset, prior_offset FROM dead_letters),
chains(partition_id, record_offset, root_offset, replay_depth, broken) AS (
    SELECT partition_id, record_offset, record_offset, 0, prior_offset IS NOT NULL
    FROM letters l
    WHERE NOT EXISTS (
        SELECT 1 FROM letters p
        WHERE p.partition_id = l.partition_id AND p.record_offset = l.prior_offset AND p.record_offset < l.record_offset
    )
    UNION ALL
    SELECT l.partition_id, l.record_offset, root_offset, replay_depth + 1, broken
    FROM chains c JOIN letters l
        ON l.partition_id = c.partition_id AND l.prior_offset = c.record_offset AND l.record_offset > c.record_offset
)
SELECT partition_id, record_offset, root_offset, replay_depth,
    count(*) OVER (PARTITION BY partition_id, root_offset) AS chain_size, broken
FROM chains
"""
