-- uses: delivery_bins, order_wide
SELECT order_id, deliver, bin, label
FROM order_wide
LEFT JOIN delivery_bins ON deliver > lo AND deliver <= hi
