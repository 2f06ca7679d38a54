-- uses: clean_delivered
SELECT * FROM clean_delivered WHERE deliver >= 30
