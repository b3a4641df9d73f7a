WITH $compared, $changes
SELECT id, date, week, region, store_id, category, product_name, shift, units_sold,
    unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost
FROM sales_transactions
SEMI JOIN (FROM segments ORDER BY ratio NULLS LAST, region, category LIMIT 5)
    USING (region, category)
