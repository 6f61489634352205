"""DuckDB SQL for parsing each CSV line and assigning its load status."""

_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 7) + "$"

INVOICE_DUMP_LOAD = rf"""
WITH split AS (
    SELECT dump_line_id, REGEXP_MATCHES(raw_line, '{_RECORD_PATTERN}') AS well_formed,
           REGEXP_EXTRACT(raw_line, '{_RECORD_PATTERN}', ['a', 'b', 'c', 'd', 'e', 'f', 'g']) AS raw
    FROM invoice_dump),
unquoted AS (
    SELECT dump_line_id, well_formed,
           [NULLIF(NULLIF(IF(part[1] = '"', REPLACE(part[2:-2], '""', '"'), part), ''), '\N')
            FOR part IN [raw.a, raw.b, raw.c, raw.d, raw.e, raw.f, raw.g]] AS texts
    FROM split),
checked AS (
    SELECT dump_line_id,
           CASE WHEN well_formed IS NOT TRUE THEN 'malformed'
                WHEN texts[1] = 'invoice_id' THEN 'header'
                WHEN texts[1] IS NULL
                     OR NOT REGEXP_FULL_MATCH(texts[1], '\d{{1,18}}')
                     OR NOT REGEXP_FULL_MATCH(texts[2], '\d{{1,18}}')
                     OR NOT REGEXP_FULL_MATCH(texts[7], '-?\d{{1,8}}(\.\d\d?)?')
                     OR LENGTH(texts[3]) NOT IN (10, 19)
                     OR IFNULL(CAST(TRY_CAST(texts[3] AS TIMESTAMP) AS VARCHAR), '')
                        NOT IN (texts[3], texts[3] || ' 00:00:00')
                THEN 'bad_value' END AS problem,
           IF(problem IS NULL, texts, NULL) AS sound
    FROM unquoted)
SELECT dump_line_id,
       COALESCE(problem, IF(dump_line_id = MIN(dump_line_id) OVER same, 'loaded', 'repeat'))
           AS status,
       CAST(sound[1] AS BIGINT) AS invoice_id, CAST(sound[2] AS BIGINT) AS customer_id,
       CAST(sound[3] AS TIMESTAMP) AS invoice_date, sound[4] AS billing_country,
       sound[5] AS billing_state, sound[6] AS billing_city,
       CAST(sound[7] AS DECIMAL(10, 2)) AS total
FROM checked WINDOW same AS (PARTITION BY CAST(sound[1] AS BIGINT))"""
