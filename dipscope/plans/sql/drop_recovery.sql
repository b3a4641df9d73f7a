WITH $dated,
weekly AS (SELECT store_id, category, sold_in, sum(revenue) AS amount FROM dated GROUP BY ALL),
dropped AS (
    SELECT store_id, category,
        sum(if(sold_in = 1, amount, 0)) AS w1, sum(if(sold_in = 2, amount, 0)) AS w2
    FROM weekly
    GROUP BY ALL
    HAVING w1 > 0 AND 5 * w2 < 4 * w1
),
followed AS (
    SELECT store_id, category, w1, w2,
        min(sold_in) FILTER (sold_in > 2 AND 5 * amount >= 4 * w1) AS recovery_week,
        greatest(coalesce(recovery_week - 2, (SELECT max(week_no) - 1 FROM weeks)), 1) AS weeks_down
    FROM dropped JOIN weekly USING (store_id, category)
    GROUP BY store_id, category, w1, w2
)
SELECT store_id, category, w1::DOUBLE AS baseline_revenue, w2::DOUBLE AS drop_revenue,
    recovery_week, weeks_down,
    (w1 * weeks_down - sum(if(sold_in BETWEEN 2 AND weeks_down + 1, amount, 0)))::DOUBLE
        AS lost_revenue
FROM followed JOIN weekly USING (store_id, category)
GROUP BY store_id, category, w1, w2, recovery_week, weeks_down
