"""DuckDB reference queries for the payload jobs."""

from weirline.jobs.shared_sql import RECORDS_CTE, field, header_values, text


def _json_to_bigint(json_expr: str) -> str:
    return f"CASE WHEN json_type({json_expr}) IN ('BIGINT', 'UBIGINT') THEN try_cast({json_expr} AS BIGINT) END"


PAYLOAD_VALIDATION = f"""
WITH {RECORDS_CTE}
SELECT partition_id, record_offset, CASE
    WHEN record_value IS NULL THEN 'null_value'
    WHEN document IS NULL THEN 'not_json'
    WHEN object IS NULL THEN 'not_object'
    WHEN malformed THEN 'bad_category'
    WHEN category IS NULL THEN 'no_category'
    ELSE 'ok' END AS verdict, malformed, category
FROM records
"""

TYPED_PAYLOAD_TABLE = f"""
WITH {RECORDS_CTE}
SELECT partition_id, record_offset, category, {text(field("object", "value"))} AS message,
    {text(field("object", "origKey"))} AS orig_key, {text(field("ctx", "zone"))} AS ctx_zone,
    {_json_to_bigint(field("object", "severity"))} AS severity, {_json_to_bigint(field("object", "serial"))} AS serial_no
FROM (SELECT *, {field("object", "ctx")} AS ctx FROM records WHERE object IS NOT NULL)
"""

PAYLOAD_FIELD_PROFILE = f"""
WITH {RECORDS_CTE},
members AS (
    SELECT partition_id, record_offset, arrived_ms, unnest(json_keys(object)) AS field_name,
        unnest(json_type(object, '$.*')) AS kind, generate_subscripts(json_keys(object), 1) AS place
    FROM records WHERE object IS NOT NULL
),
fields AS (
    SELECT * FROM members QUALIFY place = max(place) OVER (PARTITION BY partition_id, record_offset, field_name)
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
        ELSE 'number' END AS json_type,
    count(*) AS record_count, count(*) / (SELECT count(object) FROM records) AS record_share,
    min(arrived_ms) AS first_arrived_ms
FROM fields GROUP BY 1, 2
"""

FLAT_MAP_VALUES = f"""
WITH {RECORDS_CTE},
lists AS (SELECT *, json_extract({field("object", "tags")}, '$[*]') AS tags FROM records),
elements AS (SELECT *, unnest(tags) AS tag, generate_subscripts(tags, 1)::INT AS element_no FROM lists)
SELECT partition_id, record_offset, element_no, record_key, {text("tag")} AS new_value
FROM elements WHERE json_type(tag) = 'VARCHAR'
"""

UNWRAP_MESSAGES = f"""
WITH {RECORDS_CTE}
SELECT partition_id, record_offset, category AS record_key, message AS record_value
FROM (SELECT *, {text(field("object", "value"))} AS message FROM records)
WHERE category IS NOT NULL AND message IS NOT NULL
"""

BRANCH_FIRST_MATCH = f"""
SELECT DISTINCT partition_id, record_offset, CASE
    WHEN record_value IS NULL THEN 0
    WHEN strlen(record_value) > 1000 THEN 1
    WHEN len({header_values("exception cause")}) > 0 THEN 2
    WHEN starts_with(record_key, 'unit-') THEN 3 END AS branch_no, record_key, record_value
FROM input_records WHERE branch_no IS NOT NULL
"""
