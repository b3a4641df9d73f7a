WITH $compared
SELECT w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    u1 AS w1_units, u2 AS w2_units,
    round(10000 * (u2 - u1) / nullif(u1, 0)) / 100 + 0 AS units_pct_change
FROM (
    SELECT coalesce(sum(r1), 0) AS w1, coalesce(sum(r2), 0) AS w2,
        coalesce(sum(n1), 0)::BIGINT AS u1, coalesce(sum(n2), 0)::BIGINT AS u2
    FROM compared
)
