-- One row per CSV record and header column, with the field's text and its possible readings.
WITH split AS (
    SELECT record_id, source_name, string_split(header_line, ',') AS names,
           regexp_extract_all(record_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS fields
    FROM csv_records
),
cells AS (
    SELECT record_id, source_name, len(names) = len(fields) AS is_whole,
           unnest(names) AS column_name, unnest(fields) AS field
    FROM split
)
SELECT record_id, source_name, is_whole, column_name,
       nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           AS text,
       nullif(nullif(trim(text, ' '), ''), 'NaN') AS given,
       CASE WHEN regexp_full_match(given, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
            THEN try_cast(given AS TIMESTAMP) END AS as_time,
       CASE WHEN regexp_full_match(given, '[+-]?\d+')
            THEN try_cast(given AS BIGINT) END AS as_integer,
       CASE WHEN regexp_full_match(given, '[-+.\deE]+')
            THEN try_cast(given AS DOUBLE) END AS as_number
FROM cells
