WITH priced AS (
    SELECT *, 'Week_' || (floor((date - DATE '2026-02-23') / 7)::BIGINT + 1) AS week,
        units_sold::DECIMAL(19, 0) * unit_price AS revenue, round(revenue * 0.35, 2) AS cost
    FROM (FROM shift_counts WHERE COLUMNS(*) IS NOT NULL)
    JOIN stores USING (store_id)
    JOIN products USING (product_name)
)
SELECT date, week, region, store_id, category, product_name, shift, units_sold,
    unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost
FROM priced
