WITH both_loads AS (
    SELECT *, true AS is_prior FROM sales_prior_load
    UNION ALL BY NAME SELECT *, false AS is_prior FROM sales_transactions
)
SELECT date, week, region, store_id, category, product_name, shift, units_sold,
    unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost,
    count(*) FILTER (is_prior) AS prior_count, count(*) FILTER (NOT is_prior) AS current_count
FROM both_loads
WHERE date BETWEEN '2026-02-23' AND '2026-03-08'
GROUP BY ALL
HAVING prior_count <> current_count
