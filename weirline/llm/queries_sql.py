"""Brute-force DuckDB reference queries for the line deduplication and benchmark contamination jobs."""

DEDUPLICATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text <> ''),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM split),
worded AS (
    SELECT doc_id, [number, lead(number) OVER in_text, lead(number, 2) OVER in_text] AS numbers,
           [line, lead(line) OVER in_text, lead(line, 2) OVER in_text] AS ahead
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
),
runs AS (
    SELECT doc_id, numbers[1] AS first_line, numbers[width] AS last_line, ahead[1:width] AS run
    FROM worded, (VALUES (1), (2), (3)) AS widths(width)
),
later AS (
    SELECT * FROM runs WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number FROM later),
marked AS (
    SELECT lines.*, removed.number IS NOT NULL AS gone,
           lag(removed.number) OVER (PARTITION BY lines.doc_id ORDER BY lines.number) IS NULL AS after_kept
    FROM lines LEFT JOIN removed ON lines.doc_id = removed.doc_id AND lines.number = removed.number
),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT gone), '') AS kept,
           count(*) AS total, count(*) FILTER (gone) AS lost, count(*) FILTER (gone AND after_kept) AS stretches
    FROM marked GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(total, 0) AS n_lines, coalesce(lost, 0) AS n_lines_removed,
       coalesce(stretches, 0) AS n_runs_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

LOWER_CASE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {LOWER_CASE_WORDS} AS words FROM documents),
items AS (SELECT item_id, {LOWER_CASE_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
),
passages AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, places IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
