"""DuckDB reference queries for the batching and clustering jobs."""

from weirline.jobs.shared_sql import (
    ARRIVAL_ORDER_SQL,
    RECORDS_CTE,
    floor_to,
    epoch_ms,
    parsed_records_cte,
)

_BATCHED_CTE = f"""{RECORDS_CTE},
batched AS (SELECT *, {floor_to("arrived_ms", 5000)} AS batch_start_ms FROM records)"""

_POLLED_CTE = """
elements AS (
    SELECT batch_id, consumer_name, polled_at, len(polled_records)::INT AS poll_size,
        generate_subscripts(polled_records, 1)::INT AS element_no, unnest(polled_records) AS element
    FROM poll_batches
)"""

POLLED_ERROR_CLUSTERS = f"""
WITH {_POLLED_CTE},
polled AS (SELECT *, element.record_value, polled_at AS created_at, polled_at AS arrived_at FROM elements),
{parsed_records_cte("polled")}
SELECT batch_id, category, consumer_name, poll_size, count(*)::INT AS cluster_size,
    '[' || string_agg(record_value, ',' ORDER BY element_no) || ']' AS errors
FROM records WHERE NOT malformed GROUP BY ALL
"""

UNBATCH_POLLS = f"""
WITH {_POLLED_CTE}
SELECT batch_id, element_no, consumer_name, {epoch_ms("polled_at")} AS polled_ms,
    element.partition_id, element.record_offset, element.record_key, element.record_value
FROM elements
"""

CLUSTER_SIZES = f"""
WITH {_BATCHED_CTE}
SELECT batch_start_ms, category, count(*) AS cluster_size FROM batched WHERE NOT malformed GROUP BY ALL
"""

BATCH_SIZES = f"""
WITH {_BATCHED_CTE},
batches AS (
    SELECT unnest(generate_series(min(batch_start_ms), max(batch_start_ms), 5000)) AS batch_start_ms FROM batched
)
SELECT batch_start_ms, count(record_offset) AS batch_size
FROM batches LEFT JOIN batched USING (batch_start_ms) GROUP BY ALL
"""

CAPPED_CLUSTERS = f"""
WITH {_BATCHED_CTE}
SELECT partition_id, record_offset, batch_start_ms, category,
    (row_number() OVER (PARTITION BY batch_start_ms, category ORDER BY {ARRIVAL_ORDER_SQL}))::INT AS member_no,
    count(*) OVER (PARTITION BY batch_start_ms, category) AS cluster_size, record_value
FROM batched WHERE NOT malformed QUALIFY member_no <= 5
"""

# A record is consumed by the later of the first poll after its arrival and the poll after the record 500 ahead of it.
CAPPED_POLLS = f"""
WITH {_BATCHED_CTE},
queued AS (SELECT *, row_number() OVER (ORDER BY {ARRIVAL_ORDER_SQL}) AS place FROM batched),
taken AS (
    SELECT *, place // 500 * 5000
        + max(batch_start_ms + 5000 - place // 500 * 5000) OVER (PARTITION BY place % 500 ORDER BY place) AS poll_ms
    FROM queued
),
polls AS (
    SELECT poll_ms, count(*) AS poll_size, arg_min(partition_id, place) AS first_partition_id,
        arg_min(record_offset, place) AS first_offset, poll_ms - min(arrived_ms) AS max_wait_ms, max(place) AS done
    FROM taken GROUP BY poll_ms
)
SELECT poll_ms, poll_size, first_partition_id, first_offset, max_wait_ms, arrived - done AS backlog
FROM polls ASOF JOIN (SELECT arrived_ms, max(place) AS arrived FROM queued GROUP BY ALL) ON poll_ms > arrived_ms
"""
