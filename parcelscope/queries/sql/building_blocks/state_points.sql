-- uses: geo_area_centroids
SELECT place AS state, lat, lng FROM geo_area_centroids WHERE level = 'state'
