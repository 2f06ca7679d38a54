-- uses: duration_curves
SELECT * FROM duration_curves WHERE series IN ('late', 'on_time')
