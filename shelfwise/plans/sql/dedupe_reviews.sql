SELECT *, if(customer_id = 'GUEST', 0, count(*) OVER (PARTITION BY product_id, customer_id) - 1) AS replaced_count
FROM review
QUALIFY customer_id = 'GUEST'
     OR row_number() OVER (PARTITION BY product_id, customer_id ORDER BY review_date DESC, review_id DESC) = 1
