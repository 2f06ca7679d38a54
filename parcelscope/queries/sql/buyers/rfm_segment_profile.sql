-- uses: dim_customer_rfm
SELECT axis, score, count(*) AS people, avg(avg_review) AS avg_review,
       avg(avg_delivery) AS avg_delivery
FROM (
    SELECT *, unnest(['R', 'F', 'M']) AS axis, unnest([r_score, f_score, m_score]) AS score
    FROM dim_customer_rfm
)
GROUP BY axis, score
