-- The fact, with review and delivery blanked where they do not count toward a mean.
-- uses: fact_order
SELECT *,
       CASE WHEN order_status <> 'canceled' THEN review_score END AS kept_review,
       CASE WHEN order_status <> 'canceled' AND transit_day > 0
            THEN delivery_days::DECIMAL(18, 4) END AS kept_delivery,
       CASE WHEN order_status = 'canceled' THEN order_value END AS lost_value
FROM fact_order
