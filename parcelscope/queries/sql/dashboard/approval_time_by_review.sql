-- uses: fact_order
WITH scores AS (
    SELECT review_score, count(*) AS orders, avg(approving_time_h) AS avg_approval_h,
           avg(approving_time_h / 24 + delivery_days) AS avg_total_days
    FROM fact_order
    WHERE review_score IS NOT NULL AND approving_time_h IS NOT NULL
      AND is_canceled = 0 AND transit_day > 0
    GROUP BY ALL
)
SELECT own.*, own.avg_approval_h - best.avg_approval_h AS gap_h,
       own.avg_total_days - best.avg_total_days AS total_gap_days,
       100 * gap_h / 24 / nullif(total_gap_days, 0) AS gap_share_pct
FROM scores AS own LEFT JOIN scores AS best ON best.review_score = 5
