-- uses: located_items
WITH ranks AS (
    SELECT (rank() OVER by_distance + count(*) OVER by_distance) / 2 AS distance_rank,
           (rank() OVER by_transit + count(*) OVER by_transit) / 2 AS transit_rank
    FROM located_items
    WHERE distance_km IS NOT NULL
    WINDOW by_distance AS (ORDER BY distance_km), by_transit AS (ORDER BY transit)
)
SELECT count(*) AS n, nullif(corr(distance_rank, transit_rank), 'NaN') AS rho,
       round_even(rho, 2) AS rho_rounded
FROM ranks
