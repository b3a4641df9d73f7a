-- Each product's revenue in a week in which its store sold, and in the week before. Needs "used".
product_weeks AS (
    SELECT used.store_id, week_no, product_name,
        sum(if(sold_in < week_no, revenue, 0)) AS w1, sum(if(sold_in = week_no, revenue, 0)) AS w2
    FROM used
    JOIN (SELECT DISTINCT store_id, sold_in AS week_no FROM used) AS open
        ON used.store_id = open.store_id AND week_no BETWEEN sold_in AND sold_in + 1
    GROUP BY ALL
)
