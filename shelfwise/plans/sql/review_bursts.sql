SELECT DISTINCT product_id, review_date,
       count(*) OVER same_day AS day_count, count(*) OVER days_before AS prior_count,
       avg(rating) OVER same_day AS day_avg, avg(rating) OVER days_before AS prior_avg
FROM review
WINDOW same_day AS (PARTITION BY product_id, review_date),
       days_before AS (PARTITION BY product_id ORDER BY review_date
                       RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY day_count >= 5 AND day_count > prior_count
