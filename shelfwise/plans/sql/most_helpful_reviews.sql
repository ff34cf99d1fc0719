-- uses: ranked_reviews
SELECT customer_id, rating, votes, helpful, review_date
FROM ranked_reviews
WHERE asin = '0000000078' AND least(rank_high, rank_low) <= 5
ORDER BY helpful DESC NULLS FIRST, rating DESC NULLS FIRST, review_date, customer_id, votes NULLS LAST
