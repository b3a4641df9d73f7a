WITH $compared,
pairs AS (
    SELECT store_id, product_name, sum(r1) AS w1, sum(r2) AS w2,
        100 * (w2 - w1) / nullif(100 * w1, 0) AS ratio
    FROM compared
    GROUP BY store_id, product_name
)
SELECT store_id, product_name, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    rank() OVER (ORDER BY ratio NULLS LAST) AS drop_rank,
    row_number() OVER (ORDER BY ratio NULLS LAST, store_id, product_name) AS position
FROM pairs
