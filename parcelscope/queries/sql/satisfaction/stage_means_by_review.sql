-- uses: clean_delivered
SELECT review_score, count(*) AS item_cnt, avg(deliver) AS deliver,
       avg(preprocessing) AS preprocessing, avg(transit) AS transit
FROM clean_delivered
WHERE review_score IS NOT NULL
GROUP BY review_score
