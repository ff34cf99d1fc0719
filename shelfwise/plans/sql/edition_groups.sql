WITH review_sets AS (
    SELECT product_id, list_sort(list((customer_id, review_date, rating))) AS triples
    FROM (SELECT DISTINCT product_id, customer_id, review_date, rating FROM review)
    GROUP BY product_id
)
SELECT product_id, min(product_id) OVER (PARTITION BY triples) AS edition_id,
       count(*) OVER (PARTITION BY triples) AS edition_size, len(triples) AS shared_reviews
FROM review_sets
QUALIFY edition_size > 1 AND shared_reviews >= 3
