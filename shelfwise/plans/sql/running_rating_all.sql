SELECT DISTINCT product_id, review_date,
       count(*) OVER (dates RANGE CURRENT ROW) AS review_count,
       avg(rating) OVER (dates RANGE CURRENT ROW) AS day_avg,
       avg(rating) OVER (dates RANGE INTERVAL 29 DAYS PRECEDING) AS trailing_avg,
       avg(rating) OVER (dates RANGE UNBOUNDED PRECEDING) AS running_avg
FROM review
WINDOW dates AS (PARTITION BY product_id ORDER BY review_date)
