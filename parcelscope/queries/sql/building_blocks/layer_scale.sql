-- uses: delivery_map_layers
SELECT DISTINCT cohort, role, level, cmin, cmax FROM delivery_map_layers
