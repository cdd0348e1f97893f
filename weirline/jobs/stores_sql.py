"""DuckDB SQL reference queries for the expected output of the state store jobs."""

from weirline.jobs.shared_sql import FIRST_CALLS_CTE, retried_calls_cte

_RECOVERED_ENTRY = "'n' || coalesce(record_key, 'null') AS store_key, 'n' || coalesce(record_value, 'null') AS store_value"

STATE_UPSERT = """
WITH writes AS (
    SELECT partition_id, store_key, store_value, NULL::BIGINT AS source_offset
    FROM stored_entries WHERE store_name = 'latest'
    UNION SELECT partition_id, record_key, record_value, record_offset FROM input_records WHERE record_key IS NOT NULL
)
SELECT * FROM writes
QUALIFY row_number() OVER (PARTITION BY partition_id, store_key ORDER BY source_offset DESC NULLS LAST) = 1
    AND store_value IS NOT NULL
"""

STATE_SIZE = """
WITH records AS (
    SELECT DISTINCT *, (record_key IS NOT NULL AND record_value IS NOT NULL)::INT AS kept FROM input_records
),
changes AS (
    SELECT *, kept - lag(kept, 1, 0) OVER (PARTITION BY partition_id, record_key ORDER BY record_offset) AS change
    FROM records
)
SELECT partition_id, record_offset,
    (sum(change) OVER (PARTITION BY partition_id ORDER BY record_offset))::BIGINT AS store_size
FROM changes
"""

ERROR_STORE = f"""
WITH RECURSIVE {retried_calls_cte("fatal")}
SELECT partition_id, record_key AS store_key, record_value AS store_value, record_offset AS source_offset
FROM last_calls WHERE outcome = 'recoverable' AND record_key IS NOT NULL
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY partition_id, record_key) AND record_value IS NOT NULL
"""

RECOVERY_STORE = f"""
WITH RECURSIVE {FIRST_CALLS_CTE},
handled AS (
    SELECT * FROM first_calls
    QUALIFY NOT bool_or(outcome = 'fatal') OVER (PARTITION BY partition_id ORDER BY record_offset)
)
SELECT partition_id, {_RECOVERED_ENTRY}, record_offset AS source_offset
FROM handled WHERE outcome = 'recoverable'
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY partition_id, store_key)
UNION ALL
SELECT partition_id, store_key, store_value, NULL
FROM stored_entries WHERE store_name = 'errors' AND partition_id NOT IN (SELECT partition_id FROM handled)
"""

RECOVERY_SECOND_START = f"""
WITH RECURSIVE {FIRST_CALLS_CTE},
counted AS (
    SELECT *, count(*) FILTER (outcome = 'fatal') OVER (PARTITION BY partition_id ORDER BY record_offset) AS fatals
    FROM first_calls
),
called AS (
    SELECT counted.* REPLACE (
        if(fatals = 1 AND outcome = 'fatal', coalesce(second_calls.failure, 'ok'), outcome) AS outcome
    )
    FROM counted LEFT JOIN (FROM failures WHERE attempt = 2) second_calls USING (partition_id, record_offset)
),
fated AS (
    SELECT *, CASE
        WHEN bool_or(outcome = 'fatal') OVER (PARTITION BY partition_id ORDER BY record_offset) THEN NULL
        WHEN fatals = 0 THEN 1 ELSE 2
    END AS start_no
    FROM called
),
entries AS (
    SELECT partition_id, start_no, {_RECOVERED_ENTRY}, record_offset AS source_offset
    FROM fated WHERE outcome = 'recoverable' AND start_no IS NOT NULL
    QUALIFY record_offset = max(record_offset) OVER (PARTITION BY partition_id, start_no, store_key)
    UNION ALL
    SELECT partition_id, 0, store_key, store_value, NULL FROM stored_entries
    WHERE store_name = 'errors' AND partition_id NOT IN (SELECT partition_id FROM fated WHERE start_no = 1)
)
SELECT partition_id,
    if(start_no < 2 AND partition_id IN (SELECT partition_id FROM fated WHERE start_no = 2), 'drained', 'stored')
        AS status,
    store_key AS out_key, source_offset, store_value AS out_value
FROM entries
UNION ALL
SELECT partition_id, 'waiting', record_key, record_offset, record_value FROM fated WHERE start_no IS NULL
"""

RECOVERED_RESULTS = f"""
WITH RECURSIVE {retried_calls_cte("fatal")}
SELECT partition_id, record_offset, if(ok, 'ok', 'recovered') AS outcome, attempt AS calls,
    if(ok, record_key, store_key) AS result_key, if(ok, record_value, store_value) AS result_value
FROM (SELECT *, outcome = 'ok' AS ok, {_RECOVERED_ENTRY} FROM last_calls)
"""

ROLLBACK_AUDIT = f"""
WITH RECURSIVE {retried_calls_cte("fatal")}
SELECT partition_id, record_offset, attempt, error_class,
    'de' || coalesce(record_key, 'null') AS marker_key, 'de' || coalesce(record_value, 'null') AS marker_value
FROM calls WHERE outcome = 'fatal'
"""

RESTART_DRAINS = f"""
WITH RECURSIVE {retried_calls_cte("fatal")},
drains AS (SELECT partition_id, record_offset AS drain_offset FROM calls WHERE attempt = 1 AND outcome = 'fatal'),
writes AS (SELECT partition_id, record_offset, {_RECOVERED_ENTRY} FROM last_calls WHERE outcome = 'recoverable')
SELECT w.partition_id, drain_offset, store_key, arg_max(store_value, record_offset) AS store_value
FROM writes w ASOF JOIN drains d ON w.partition_id = d.partition_id AND record_offset < drain_offset
GROUP BY ALL
UNION ALL
SELECT partition_id, first_offset, store_key, store_value
FROM stored_entries
JOIN (SELECT partition_id, min(record_offset) AS first_offset FROM input_records GROUP BY ALL) USING (partition_id)
WHERE store_name = 'errors'
"""
