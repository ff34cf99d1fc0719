-- uses: ranked_reviews
SELECT review_id, asin, rating, helpful, rank_high, rank_low FROM ranked_reviews WHERE least(rank_high, rank_low) <= 5
