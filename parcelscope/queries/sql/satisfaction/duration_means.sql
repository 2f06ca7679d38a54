-- uses: item_wide
SELECT count(*) AS item_cnt, avg(delay) AS delay, avg(deliver) AS deliver,
       avg(transit) AS transit, avg(preprocessing) AS preprocessing
FROM item_wide
