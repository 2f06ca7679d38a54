-- uses: csv_cells
SELECT record_id, column_name AS milestone, text, as_time AS parsed
FROM csv_cells
WHERE source_name = 'market_orders' AND is_whole
  AND column_name SIMILAR TO 'order_.*(stamp|_at|_date)'
