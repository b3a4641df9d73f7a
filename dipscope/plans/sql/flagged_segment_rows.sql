WITH $compared, $changes
SELECT id, date, week, region, store_id, category, product_name, shift, units_sold,
    unit_price::DOUBLE AS unit_price, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost,
    pct AS segment_pct_change
FROM sales_transactions
JOIN (SELECT region, category, pct FROM segments WHERE pct < -20) USING (region, category)
