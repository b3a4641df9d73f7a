WITH $compared
SELECT region, category, sum(r1)::DOUBLE AS week1_revenue, sum(r2)::DOUBLE AS week2_revenue,
    sum(n1)::BIGINT AS week1_units, sum(n2)::BIGINT AS week2_units
FROM compared
GROUP BY region, category
ORDER BY region, category
