SELECT *
FROM market_orders
WHERE order_purchase_timestamp::DATE BETWEEN '2017-01-01' AND '2018-06-30'
