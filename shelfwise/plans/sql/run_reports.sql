-- uses: most_helpful_reviews, better_selling_similar, daily_rating, top_sellers_by_group
-- uses: top_helpful_products, top_helpful_categories, top_reviewers
SELECT 'q1' AS report, count(*) AS row_count FROM most_helpful_reviews
UNION ALL SELECT 'q2', count(*) FROM better_selling_similar
UNION ALL SELECT 'q3', count(*) FROM daily_rating
UNION ALL SELECT 'q4', count(*) FROM top_sellers_by_group
UNION ALL SELECT 'q5', count(*) FROM top_helpful_products
UNION ALL SELECT 'q6', count(*) FROM top_helpful_categories
UNION ALL SELECT 'q7', count(*) FROM top_reviewers
