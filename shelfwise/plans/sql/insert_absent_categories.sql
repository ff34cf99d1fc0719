-- uses: extract_categories
SELECT *, false AS inserted FROM category
UNION ALL
SELECT *, true FROM extract_categories ANTI JOIN category USING (category_id)
