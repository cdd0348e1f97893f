"""DuckDB SQL reference queries for the expected output of the topic jobs."""

from weirline.jobs.shared_sql import ARRIVAL_ORDER_SQL, epoch_ms, decode_utf8

SEND_RECEIPT_REPORT = """
WITH receipts AS (SELECT DISTINCT *, partition_id IS NOT NULL AND record_offset IS NOT NULL AS ok FROM send_receipts)
SELECT 'written' AS outcome, partition_id, NULL::VARCHAR AS error_message, count(*) AS receipt_count,
    count(DISTINCT message_id) AS message_count, min(record_offset) AS min_offset, max(record_offset) AS max_offset
FROM receipts WHERE ok GROUP BY partition_id
UNION ALL
SELECT 'failed', NULL, error_message, count(*), count(DISTINCT message_id), NULL, NULL
FROM receipts WHERE NOT ok GROUP BY error_message
"""

DELIVERY_AUDIT = """
WITH claims AS (
    SELECT *, count(*) OVER (PARTITION BY partition_id, record_offset) AS claimants
    FROM (SELECT DISTINCT message_id, partition_id, record_offset FROM send_receipts)
    WHERE partition_id IS NOT NULL AND record_offset IS NOT NULL
),
counted AS (
    SELECT message_id,
        (SELECT count(DISTINCT receipt_id) FROM send_receipts r WHERE r.message_id = m.message_id) AS receipt_count,
        (SELECT count(*) FROM claims c WHERE c.message_id = m.message_id) AS position_count
    FROM outbox_messages m
)
SELECT *, CASE
    WHEN receipt_count = 0 THEN 'unsent'
    WHEN position_count = 0 THEN 'failed'
    WHEN message_id IN (SELECT message_id FROM claims WHERE claimants > 1) THEN 'contested'
    WHEN position_count > 1 THEN 'doubled'
    ELSE 'delivered' END AS status
FROM counted
"""

MULTI_TOPIC_READ = f"""
SELECT topic, partition_id, record_offset, record_key, record_value, {epoch_ms("created_at")} AS created_ms,
    coalesce(len(headers), 0)::INT AS header_count
FROM (
    SELECT 'test' AS topic, * FROM input_records
    UNION SELECT 'myErrorTopic', * EXCLUDE (prior_offset) FROM dead_letters
)
"""

DECODE_TOPICS = f"""
SELECT topic, partition_id, record_offset, {decode_utf8("key_bytes")} AS record_key, {decode_utf8("value_bytes")} AS record_value,
    key_bytes IS NULL OR try(decode(key_bytes)) IS NOT NULL AS key_valid,
    value_bytes IS NULL OR try(decode(value_bytes)) IS NOT NULL AS value_valid
FROM (SELECT DISTINCT * FROM wire_records)
"""

ENCODE_TOPIC = """
SELECT DISTINCT partition_id, record_offset, lower(hex(encode(record_key))) AS key_hex,
    strlen(record_value)::INT AS value_size, md5(record_value) AS value_md5
FROM input_records
"""

ARCHIVE_TOPIC = """
SELECT strftime(utc, '%Y-%m-%d') AS record_date, hour(utc)::INT AS record_hour, count(*) AS record_count,
    count(*) - count(record_value) AS null_values, sum(coalesce(strlen(record_value), 0))::BIGINT AS value_bytes,
    sum(coalesce(len(headers), 0))::BIGINT AS header_count
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(created_at)) AS utc FROM input_records)
GROUP BY ALL
"""

PEEK_METRICS = f"""
SELECT count(*) AS row_count, count(*) - count(record_key) AS null_keys, count(*) - count(record_value) AS null_values,
    coalesce(sum(strlen(record_value)), 0)::BIGINT AS value_bytes,
    coalesce(max(strlen(record_value)), 0) AS max_value_bytes,
    min({epoch_ms("created_at")}) AS min_created_ms, max({epoch_ms("created_at")}) AS max_created_ms
FROM input_records
"""

RESENT_RECORD_FILTER = f"""
SELECT partition_id, record_offset, record_key, record_value, {epoch_ms("created_at")} AS created_ms
FROM input_records
QUALIFY row_number() OVER (PARTITION BY record_key, record_value, created_at ORDER BY {ARRIVAL_ORDER_SQL}) = 1
"""

TOPIC_LISTING = f"""
SELECT topic, count(DISTINCT partition_id) AS partition_count, count(*) AS record_count,
    sum(coalesce(octet_length(key_bytes), 0) + coalesce(octet_length(value_bytes), 0))::BIGINT AS byte_count,
    min({epoch_ms("created_at")}) AS first_created_ms, max({epoch_ms("created_at")}) AS last_created_ms
FROM (SELECT DISTINCT * FROM wire_records) GROUP BY topic
"""

PARTITION_LOAD = """
WITH records AS (SELECT DISTINCT * FROM input_records),
busiest AS (
    SELECT partition_id, record_key AS busiest_key, count(*) AS busiest_count
    FROM records WHERE record_key IS NOT NULL GROUP BY partition_id, record_key
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY count(*) DESC, encode(record_key)) = 1
)
SELECT partition_id, count(*) AS record_count, count(*) / (SELECT count(*) FROM records) AS record_share,
    sum(coalesce(strlen(record_value), 0))::BIGINT AS value_bytes, count(DISTINCT record_key) AS key_count,
    busiest_key, coalesce(busiest.busiest_count, 0) AS busiest_count
FROM records LEFT JOIN busiest USING (partition_id)
GROUP BY partition_id, busiest_key, busiest.busiest_count
"""

GROUP_BY_KEY = f"""
SELECT record_key, count(*) AS record_count, count(DISTINCT partition_id) AS partition_count,
    min({epoch_ms("arrived_at")}) AS first_arrived_ms, max({epoch_ms("arrived_at")}) AS last_arrived_ms,
    last(record_value ORDER BY {ARRIVAL_ORDER_SQL}) AS latest_value
FROM (SELECT DISTINCT * FROM input_records) WHERE record_key IS NOT NULL GROUP BY record_key
"""

HEADER_PROFILE = """
SELECT header.header_key, count(DISTINCT (partition_id, record_offset)) AS record_count, count(*) AS header_count,
    count(*) - count(header.header_value) AS null_values,
    count(header.header_value) - count(try(decode(header.header_value))) AS binary_values
FROM (SELECT *, unnest(headers) AS header FROM (SELECT DISTINCT * FROM input_records))
WHERE header IS NOT NULL GROUP BY 1
"""
