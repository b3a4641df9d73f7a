WITH kept AS (
    SELECT * EXCLUDE (id), min(id) AS id, count(*) AS copies FROM sales_transactions GROUP BY ALL
)
SELECT id, date, week, region, store_id, category, product_name, shift, units_sold,
    unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost,
    copies, count(*) OVER (PARTITION BY date, store_id, product_name, shift) AS versions
FROM kept
