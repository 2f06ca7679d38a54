WITH times AS (
    SELECT order_status, order_purchase_timestamp AS purchase, order_approved_at AS approval,
           order_delivered_carrier_date AS carrier, order_delivered_customer_date AS arrival
    FROM market_orders
)
SELECT order_status, count(*) AS orders,
       count(*) - count(approval) AS no_approval,
       count(*) - count(carrier) AS no_carrier,
       count(*) - count(arrival) AS no_arrival,
       count(*) FILTER (approval < purchase) AS approval_before_purchase,
       count(*) FILTER (carrier < approval) AS carrier_before_approval,
       count(*) FILTER (arrival < carrier) AS arrival_before_carrier,
       count(*) FILTER (arrival = carrier) AS zero_transit,
       count(*) FILTER (approval BETWEEN purchase AND carrier AND carrier < arrival) AS in_sequence
FROM times
GROUP BY order_status
