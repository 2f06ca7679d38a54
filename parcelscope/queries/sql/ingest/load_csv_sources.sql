-- uses: csv_values, source_columns
SELECT source_name, column_name,
       count(*) FILTER (is_loaded) AS loaded,
       count(*) FILTER (NOT is_loaded) AS rejected,
       count(value) FILTER (is_loaded) AS non_null,
       count(DISTINCT value) FILTER (is_loaded) AS distinct_values
FROM source_columns
LEFT JOIN csv_values USING (source_name, column_name)
GROUP BY ALL
