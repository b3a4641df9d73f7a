WITH $dated,
used AS (SELECT * FROM dated),
$product_weeks,
cases AS (SELECT *, 5 * w2 < 4 * w1 AS drops FROM product_weeks WHERE w1 > 0)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS case_count,
    count(*) FILTER (a.drops) AS a_drops, count(*) FILTER (b.drops) AS b_drops,
    count(*) FILTER (a.drops AND b.drops) AS joint_drops,
    joint_drops * case_count / (a_drops * b_drops) AS lift
FROM cases a JOIN cases b USING (store_id, week_no)
WHERE a.product_name < b.product_name
GROUP BY product_a, product_b
HAVING joint_drops >= 5
