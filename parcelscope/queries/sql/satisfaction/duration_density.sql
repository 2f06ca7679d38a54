-- uses: duration_curves
SELECT * FROM duration_curves WHERE series IN ('delay', 'deliver', 'transit')
