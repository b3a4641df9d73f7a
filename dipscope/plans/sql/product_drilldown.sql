WITH $compared, $changes
SELECT product_name,
    w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue, pct AS revenue_pct_change,
    u1 AS w1_units, u2 AS w2_units, units_pct AS units_pct_change
FROM members
WHERE level = 'product' AND region = 'Valdmere' AND category = 'Orchard Fruit'
ORDER BY ratio NULLS LAST, product_name
