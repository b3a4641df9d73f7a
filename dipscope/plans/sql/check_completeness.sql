WITH present AS (
    SELECT 'sales_feed' AS table_name, *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM sales_feed) ON COLUMNS(*))
    UNION ALL
    SELECT 'shift_counts', *
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM shift_counts) ON COLUMNS(*))
),
sizes AS (
    SELECT 'sales_feed' AS table_name, count(*) AS row_count FROM sales_feed
    UNION ALL SELECT 'shift_counts', count(*) FROM shift_counts
),
expected AS (
    SELECT table_name, true AS wanted, unnest([
        'date', 'week', 'region', 'store_id', 'category', 'product_name', 'shift', 'units_sold',
        'unit_price', 'revenue', 'cost'
    ]) AS name
    FROM sizes
)
SELECT table_name, name AS column_name,
    CASE
        WHEN value IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'unexpected'
        WHEN value < row_count THEN 'has_nulls' ELSE 'ok'
    END AS status,
    row_count, row_count - value AS null_count
FROM present FULL JOIN expected USING (table_name, name) JOIN sizes USING (table_name)
