-- Every linked pair of products, once in each direction.
-- uses: links
SELECT src, dst FROM links UNION SELECT dst, src FROM links
