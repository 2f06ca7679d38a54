-- uses: item_wide
SELECT *, (deliver >= 30)::INT AS is_slow
FROM item_wide
WHERE order_status = 'delivered'
  AND order_purchase_timestamp::DATE BETWEEN '2017-01-01' AND '2018-06-30'
  AND order_delivered_carrier_date BETWEEN order_approved_at AND order_delivered_customer_date
