-- The delivery-time bins in days.
SELECT *
FROM (
    VALUES (1, 0, 10, '~10日'), (2, 10, 20, '11~20日'), (3, 20, 30, '21~30日'),
           (4, 30, 40, '31~40日'), (5, 40, 50, '41~50日'), (6, 50, 100, '51~100日')
) AS bins (bin, lo, hi, label)
