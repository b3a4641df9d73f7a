WITH $compared
SELECT store_id, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    u1 AS w1_units, u2 AS w2_units,
    round(10000 * (u2 - u1) / nullif(u1, 0)) / 100 + 0 AS units_pct_change
FROM (
    SELECT store_id, sum(r1) AS w1, sum(r2) AS w2, sum(n1)::BIGINT AS u1, sum(n2)::BIGINT AS u2
    FROM compared
    GROUP BY ALL
)
