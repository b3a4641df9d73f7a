WITH $compared,
comparable AS (
    SELECT store_id, true AS kept FROM compared WHERE week = 'Week_1'
    INTERSECT SELECT store_id, true FROM compared WHERE week = 'Week_2'
),
totals AS (
    SELECT region, category, sum(r1) AS w1, sum(r2) AS w2,
        sum(if(kept, r1, 0)) AS k1, sum(if(kept, r2, 0)) AS k2
    FROM compared LEFT JOIN comparable USING (store_id)
    GROUP BY ALL
)
SELECT region, category,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    k1::DOUBLE AS comparable_w1_revenue, k2::DOUBLE AS comparable_w2_revenue,
    round(1000000 * (k2 - k1) / nullif(100 * k1, 0)) / 100 + 0 AS comparable_pct_change,
    (w1 - k1)::DOUBLE AS closed_revenue, (w2 - k2)::DOUBLE AS opened_revenue
FROM totals
