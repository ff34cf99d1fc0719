-- uses: valid_events
WITH marked AS (
    SELECT *,
           posted_at > lag(posted_at) OVER (PARTITION BY customer_id ORDER BY posted_at) + INTERVAL 30 MINUTES AS opens
    FROM valid_events
    WHERE customer_id <> 'GUEST'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY posted_at) AS session_no FROM marked
)
SELECT customer_id, min(posted_at) AS first_posted, max(posted_at) AS last_posted,
       count(*) AS review_count, count(DISTINCT product_id) AS product_count
FROM numbered
GROUP BY customer_id, session_no
