WITH $compared
SELECT region, store_id, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    rank() OVER (PARTITION BY region ORDER BY 100 * (w2 - w1) / nullif(100 * w1, 0) NULLS LAST)
        AS drop_rank
FROM (SELECT region, store_id, sum(r1) AS w1, sum(r2) AS w2 FROM compared GROUP BY ALL)
