-- uses: valid_events
SELECT product_id, posted_at::DATE AS review_date, count(*) FILTER (NOT late) AS review_count,
       count(*) FILTER (late) AS late_count, avg(rating) FILTER (NOT late) AS avg_rating
FROM (SELECT *, arrived_at > posted_at + INTERVAL 24 HOURS AS late FROM valid_events)
GROUP BY ALL
