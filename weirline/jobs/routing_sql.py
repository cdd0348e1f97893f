"""DuckDB reference queries for the routing jobs."""

from weirline.jobs.shared_sql import (
    FIRST_CALLS_CTE,
    RECORDS_CTE,
    retried_calls_cte,
    floor_to,
)

CLASSIFY_ERRORS = f"""
WITH RECURSIVE {FIRST_CALLS_CTE}
SELECT partition_id, record_offset, outcome, error_class, error_message FROM first_calls
"""

ERROR_ROUTING = f"""
WITH RECURSIVE {retried_calls_cte("fatal")}
SELECT partition_id, record_offset, if(outcome = 'ok', 'success', 'myErrorTopic') AS topic, record_key, record_value,
    (coalesce(len(headers), 0) + if(outcome = 'ok', 0, 1))::INT AS header_count,
    if(outcome = 'ok', NULL, coalesce(error_message, '')) AS cause
FROM last_calls
"""

POISON_RECORD_RESUME = f"""
WITH RECURSIVE {FIRST_CALLS_CTE}
SELECT partition_id, outcome, if(outcome = 'ok', 'success', 'myErrorTopic') AS topic, count(*) AS record_count,
    min(record_offset) AS min_offset, max(record_offset) AS max_offset
FROM first_calls GROUP BY ALL
"""

FAIL_FAST_STOP = f"""
WITH RECURSIVE {FIRST_CALLS_CTE},
stopped AS (
    SELECT *, min(record_offset) FILTER (WHERE outcome = 'fatal') OVER (PARTITION BY partition_id) AS stop_offset
    FROM first_calls
)
SELECT partition_id, stop_offset,
    max(error_class) FILTER (WHERE record_offset = stop_offset) AS error_class,
    max(error_message) FILTER (WHERE record_offset = stop_offset) AS error_message,
    count(*) FILTER (WHERE reached AND outcome = 'ok') AS success_count,
    count(*) FILTER (WHERE reached AND outcome = 'recoverable') AS dead_letter_count,
    count(*) FILTER (WHERE NOT reached) AS unreached_count
FROM (SELECT *, coalesce(record_offset < stop_offset, true) AS reached FROM stopped)
GROUP BY partition_id, stop_offset
"""

RETRY_UNTIL_SETTLED = f"""
WITH RECURSIVE {retried_calls_cte("recoverable")}
SELECT partition_id, record_offset, if(bool_or(outcome = 'ok'), 'success', 'parked') AS outcome,
    max(attempt) AS calls, arg_max(error_class, attempt) AS last_error_class
FROM calls GROUP BY partition_id, record_offset
"""

RETRY_COSTS = f"""
WITH RECURSIVE {retried_calls_cte("recoverable")}, {RECORDS_CTE}
SELECT category, count(*) AS record_count, sum(attempt)::BIGINT AS call_count, max(attempt) AS most_calls,
    count(*) FILTER (WHERE outcome = 'ok' AND attempt > 1) AS saved_count,
    count(*) FILTER (WHERE outcome = 'fatal') AS parked_count
FROM last_calls JOIN records USING (partition_id, record_offset) GROUP BY category
"""

PUBLISH_ROUTE_MONITOR = """
SELECT message_id, if(fails, 'myErrorTopic', 'success') AS topic, message_key AS record_key, category, message_text,
    if(fails, 'tr exc ' || message_id, NULL) AS cause
FROM (
    SELECT *, ('0x' || substr(md5('recoverable:' || message_id), 1, 8))::BIGINT / 4294967296 < 0.33 AS fails
    FROM outbox_messages
)
"""

FAILURE_RATE_WINDOWS = f"""
WITH RECURSIVE {FIRST_CALLS_CTE}, {RECORDS_CTE}
SELECT category, {floor_to("created_ms", 60000)} AS window_start_ms,
    count(*) FILTER (WHERE outcome = 'ok') AS ok_count,
    count(*) FILTER (WHERE outcome = 'recoverable') AS recoverable_count,
    count(*) FILTER (WHERE outcome = 'fatal') AS fatal_count,
    count(*) FILTER (WHERE outcome <> 'ok') / count(*) AS failure_rate
FROM records JOIN first_calls USING (partition_id, record_offset) WHERE category IS NOT NULL GROUP BY ALL
"""

FAILURES_BY_ANCESTOR = """
WITH RECURSIVE catches(error_class, catcher) AS (
    SELECT DISTINCT error_class, error_class FROM call_failures
    UNION
    SELECT error_class, parent_name FROM catches JOIN error_classes ON class_name = catcher
    WHERE parent_name IS NOT NULL
)
SELECT catcher AS class_name, count(*) FILTER (WHERE catcher = error_class) AS direct_count, count(*) AS caught_count,
    count(DISTINCT (partition_id, record_offset)) AS record_count
FROM (SELECT DISTINCT * FROM call_failures) JOIN catches USING (error_class) GROUP BY catcher
"""
