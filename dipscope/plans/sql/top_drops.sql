WITH $compared, $changes
SELECT row_number() OVER (ORDER BY ratio NULLS LAST, region, category) AS position,
    region, category,
    w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue, pct AS revenue_pct_change,
    u1 AS w1_units, u2 AS w2_units, units_pct AS units_pct_change,
    rank() OVER (ORDER BY ratio NULLS LAST) AS drop_rank
FROM segments
QUALIFY position <= 5
ORDER BY position
