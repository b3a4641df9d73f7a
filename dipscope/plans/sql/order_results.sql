WITH $compared
SELECT store_id, category, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    row_number() OVER (
        ORDER BY 100 * (w2 - w1) / nullif(100 * w1, 0) NULLS LAST, store_id, category
    ) AS position
FROM (SELECT store_id, category, sum(r1) AS w1, sum(r2) AS w2 FROM compared GROUP BY ALL)
ORDER BY position
