WITH $dated,
used AS (SELECT * FROM dated SEMI JOIN products USING (product_name)),
$product_weeks
SELECT store_id, category, week_no, count(*) FILTER (vanished) AS vanished_products,
    sum(if(vanished, w1 - w2, 0))::DOUBLE AS lost_revenue,
    sum(if(vanished, 0, w1))::DOUBLE AS rest_previous_revenue,
    sum(if(vanished, 0, w2))::DOUBLE AS rest_revenue,
    least(greatest(sum(if(vanished, 0, w2 - w1)), 0)::DOUBLE, lost_revenue) AS offset_revenue,
    offset_revenue / lost_revenue AS offset_share
FROM (SELECT *, w1 > 0 AND w2 <= 0 AS vanished FROM product_weeks JOIN products USING (product_name))
GROUP BY store_id, category, week_no
HAVING vanished_products > 0
