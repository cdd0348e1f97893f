"""Shared SQL expressions and CTEs for the DuckDB reference queries that define each job's expected output."""

ARRIVAL_ORDER_SQL = "arrived_at, partition_id, record_offset"

# Matches one UTF-8 sequence, its longest well-formed prefix, or a single invalid byte, in upper-case hex.
_UTF8_UNIT = (
    "[0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}|.."
)


def floor_to(number: str, step: int) -> str:
    """Return SQL that rounds ``number`` down to a multiple of ``step``."""
    return f"({number} - ({number} % {step} + {step}) % {step})"


def epoch_ms(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch milliseconds, rounding down."""
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


def decode_utf8(blob: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob}), '{_UTF8_UNIT}')"
    lossy_text = f"array_to_string([coalesce(try(decode(unhex(unit))), chr(65533)) FOR unit IN {sequences}], '')"
    return f"coalesce(try(decode({blob})), {lossy_text})"


def header_values(name: str) -> str:
    """Return SQL that lists the values of all headers with the given name."""
    return f"[h.header_value FOR h IN headers IF h.header_key = '{name}']"


def field(document: str, name: str) -> str:
    """Return SQL that extracts a JSON field, using the last occurrence if the key is duplicated."""
    return f"json_extract({document}, '$.*')[-list_position(list_reverse(json_keys({document})), '{name}')]"


def text(json_expr: str) -> str:
    """Return SQL that extracts the value of a JSON string, or null for any other type."""
    return f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN json_extract_string({json_expr}, '$') END"


def parsed_records_cte(table: str = "input_records") -> str:
    """Build a deduplicated ``records`` CTE with ``document`` (strict JSON), ``object``, ``category`` and times in ms."""
    return rf"""
documents AS (
    SELECT *, CASE WHEN json_valid(record_value) AND NOT regexp_matches(
        regexp_replace(record_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]'
    ) THEN record_value END AS document
    FROM (SELECT DISTINCT * FROM {table})
),
objects AS (SELECT *, CASE WHEN json_type(document) = 'OBJECT' THEN document END AS object FROM documents),
records AS (
    SELECT *, {text("category_field")} AS category,
        object IS NULL OR coalesce(json_type(category_field), 'NULL') NOT IN ('VARCHAR', 'NULL') AS malformed,
        {epoch_ms("created_at")} AS created_ms, {epoch_ms("arrived_at")} AS arrived_ms
    FROM (SELECT *, {field("object", "category")} AS category_field FROM objects)
)"""


RECORDS_CTE = parsed_records_cte()

FAILURES_CTE = """
recoverable(name) AS (
    SELECT 'IllegalStateException'
    UNION SELECT class_name FROM error_classes JOIN recoverable ON parent_name = name
),
failures AS (
    SELECT DISTINCT *,
        CASE WHEN error_class IN (SELECT name FROM recoverable) THEN 'recoverable' ELSE 'fatal' END AS failure
    FROM call_failures
)"""

FIRST_CALLS_CTE = f"""{FAILURES_CTE},
first_calls AS (
    SELECT *, coalesce(failure, 'ok') AS outcome
    FROM (SELECT DISTINCT * FROM input_records)
    LEFT JOIN (SELECT * FROM failures WHERE attempt = 1) USING (partition_id, record_offset)
)"""


def retried_calls_cte(retry_on: str) -> str:
    """Build CTEs for retrying ``retry_on`` failures: ``calls`` (all attempts) and ``last_calls`` (last per record)."""
    return f"""{FAILURES_CTE},
made(partition_id, record_offset, attempt) AS (
    SELECT DISTINCT partition_id, record_offset, 1 FROM input_records
    UNION ALL
    SELECT partition_id, record_offset, attempt + 1
    FROM made JOIN failures USING (partition_id, record_offset, attempt) WHERE failure = '{retry_on}'
),
calls AS (
    SELECT *, coalesce(failure, 'ok') AS outcome
    FROM made LEFT JOIN failures USING (partition_id, record_offset, attempt)
    JOIN (SELECT DISTINCT * FROM input_records) USING (partition_id, record_offset)
),
last_calls AS (SELECT * FROM calls WHERE outcome <> '{retry_on}')"""
