-- The CSV cells of known columns in a canonical spelling, and whether their record is loaded.
-- uses: csv_cells, source_columns
WITH typed AS (
    SELECT record_id, source_name, column_name, is_whole, given,
           CASE WHEN column_name LIKE '%zip_code_prefix' AND length(text) < 5
                    THEN lpad(text, 5, '0')
                WHEN data_type = 'VARCHAR' THEN text
                WHEN data_type = 'TIMESTAMP' THEN as_time::VARCHAR
                WHEN data_type = 'BIGINT' THEN as_integer::VARCHAR
                WHEN data_type = 'INTEGER' THEN try_cast(as_integer AS INT)::VARCHAR
                WHEN data_type = 'DOUBLE' THEN as_number::VARCHAR
                ELSE try_cast(as_number AS DECIMAL(12, 2))::VARCHAR
           END AS value
    FROM csv_cells
    JOIN source_columns USING (source_name, column_name)
)
SELECT record_id, source_name, column_name, value,
       bool_and(is_whole AND (given IS NULL OR value IS NOT NULL)) OVER (PARTITION BY record_id)
           AS is_loaded
FROM typed
