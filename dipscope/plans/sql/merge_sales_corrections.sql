WITH $corrected
SELECT id, date, week, region, store_id, category, product_name, shift, units_sold,
    unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost,
    CASE
        WHEN correction_id IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM sales_transactions) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM corrected
