-- uses: located_items
SELECT count(distance_km) AS n, nullif(corr(distance_km, transit), 'NaN') AS r,
       round_even(r, 2) AS r_rounded
FROM located_items
