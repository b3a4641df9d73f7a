WITH $compared, $changes
SELECT region, category, store_id, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    pct AS revenue_pct_change,
    rank() OVER (PARTITION BY region, category ORDER BY ratio) AS drop_rank
FROM members
WHERE level = 'store' AND pct IS NOT NULL
QUALIFY drop_rank <= 3
