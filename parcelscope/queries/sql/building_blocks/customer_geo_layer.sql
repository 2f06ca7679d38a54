-- uses: delivery_map_layers
SELECT * EXCLUDE (role, size, cmin, cmax) FROM delivery_map_layers WHERE role = 'customer'
