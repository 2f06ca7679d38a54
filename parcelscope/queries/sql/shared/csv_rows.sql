-- The loaded CSV records, each as a map from column name to value.
-- uses: csv_values
SELECT record_id, source_name,
       map(list(column_name ORDER BY column_name), list(value ORDER BY column_name)) AS cell
FROM csv_values
WHERE is_loaded
GROUP BY ALL
