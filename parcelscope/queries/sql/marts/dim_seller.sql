-- uses: geo_zip
SELECT seller_id, seller_state, seller_zip_code_prefix AS zip, lat, lng
FROM sellers
LEFT JOIN geo_zip ON geo_zip.zip = seller_zip_code_prefix
