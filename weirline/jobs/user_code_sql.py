"""DuckDB SQL reference queries for the expected output of the user code example jobs."""

from weirline.jobs.shared_sql import (
    ARRIVAL_ORDER_SQL,
    RECORDS_CTE,
    field,
    floor_to,
    header_values,
    epoch_ms,
    parsed_records_cte,
    text,
    decode_utf8,
)

TRY_MAP_OUTCOMES = f"""
WITH {RECORDS_CTE},
texts AS (SELECT *, regexp_extract({text(field("object", "value"))}, '[0-9]+') AS digits FROM records),
tried AS (SELECT *, try_cast(digits AS INT) AS result_number FROM texts)
SELECT partition_id, record_offset, record_key, record_value, result_number IS NOT NULL AS ok, result_number, CASE
    WHEN object IS NULL THEN 'malformed'
    WHEN digits IS NULL THEN 'no_text'
    WHEN digits = '' THEN 'no_number'
    WHEN result_number IS NULL THEN 'overflow' END AS error_kind
FROM tried
"""

CUSTOM_CALL_ROUTING = f"""
SELECT partition_id, record_offset, if(ok, 'success', 'myErrorTopic') AS topic, record_key,
    if(ok, result_number::VARCHAR, record_value) AS record_value, error_kind AS cause
FROM ({TRY_MAP_OUTCOMES})
"""

CUSTOM_TRANSFORMER = f"""
WITH {RECORDS_CTE}
SELECT partition_id, record_offset, category AS new_key, record_key AS old_key,
    lag(category) OVER (PARTITION BY partition_id, record_key ORDER BY record_offset) AS previous_category,
    {decode_utf8("origins[-1]")} AS origin
FROM (SELECT *, {header_values("origin")} AS origins FROM records)
WHERE category IS NOT NULL AND record_key IS NOT NULL
QUALIFY previous_category IS DISTINCT FROM category
"""

CUSTOM_VALUE_TRANSFORMER = f"""
WITH {RECORDS_CTE}
SELECT partition_id, record_offset, record_key, nullif(
    count(category) OVER (PARTITION BY partition_id, category, {floor_to("arrived_ms", 5000)} ORDER BY {ARRIVAL_ORDER_SQL}), 0
) AS new_value
FROM records
"""

CUSTOM_PROCESSOR = f"""
SELECT partition_id, record_key, count(*) AS letter_count, coalesce(sum(len(causes)), 0)::BIGINT AS cause_count,
    arg_max(coalesce({decode_utf8("causes[-1]")}, ''), record_offset) FILTER (WHERE len(causes) > 0) AS last_cause
FROM (SELECT DISTINCT *, {header_values("exception cause")} AS causes FROM dead_letters)
WHERE record_key IS NOT NULL GROUP BY ALL
"""

CUSTOM_FOLD = f"""
WITH {RECORDS_CTE},
clusters AS (
    SELECT {floor_to("arrived_ms", 5000)} AS batch_start_ms, category, count(*) AS member_count,
        list(strlen(record_value) ORDER BY {ARRIVAL_ORDER_SQL}) AS lengths
    FROM records WHERE category IS NOT NULL GROUP BY ALL
)
SELECT batch_start_ms, category, member_count,
    list_reduce(lengths, lambda total, size: (total * 31 + size) % 1000000007, 0::BIGINT) AS checksum
FROM clusters
"""

CUSTOM_HEADER_TRANSFORMER = f"""
WITH marked AS (
    SELECT *,
        [coalesce(h.header_key, 'null') || '=' || coalesce(lower(hex(h.header_value)), 'null') FOR h IN headers] AS old,
        if(attempt = 1, ['exception cause=' || lower(hex(coalesce(error_message, '')))], []) AS added
    FROM (SELECT DISTINCT * FROM input_records)
    LEFT JOIN (SELECT DISTINCT * FROM call_failures WHERE attempt = 1) USING (partition_id, record_offset)
)
SELECT partition_id, record_offset, record_key, record_value, {epoch_ms("created_at")} AS created_ms,
    coalesce(array_to_string(list_concat(old, added), ','), '') AS header_list
FROM marked
"""

CUSTOM_RECORD_ACTION = """
SELECT DISTINCT partition_id, record_offset,
    'GOT KEY ' || coalesce(record_key, 'null') || ' and VALUE ' || coalesce(record_value, 'null') AS log_line
FROM input_records
"""

CUSTOM_STAGE_CHAIN = f"""
WITH decoded AS (
    SELECT topic, partition_id, record_offset, created_at, created_at AS arrived_at,
        try(decode(value_bytes)) AS record_value
    FROM wire_records WHERE created_at IS NOT NULL
),
{parsed_records_cte("decoded")},
elements AS (SELECT created_ms, unnest(json_extract({field("object", "tags")}, '$[*]')) AS element FROM records)
SELECT {text("element")} AS tag, {floor_to("created_ms", 4000)} AS window_start_ms,
    window_start_ms + 4000 AS window_end_ms, count(*) AS cnt
FROM elements WHERE json_type(element) = 'VARCHAR' GROUP BY ALL
"""
