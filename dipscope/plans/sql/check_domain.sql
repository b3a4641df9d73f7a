WITH found AS (
    SELECT name, value, count(*) AS row_count
    FROM (UNPIVOT (SELECT week, region, category, shift FROM sales_transactions) ON COLUMNS(*))
    GROUP BY ALL
),
expected AS (
    SELECT 'week' AS name, 'Week_' || unnest(generate_series(1, 8)) AS value
    UNION SELECT 'region', region FROM stores
    UNION SELECT 'category', category FROM products
    UNION SELECT 'shift', unnest(['Morning', 'Afternoon', 'Evening'])
)
SELECT name AS column_name, value, 'unexpected' AS problem, row_count
FROM found ANTI JOIN expected USING (name, value)
UNION ALL
SELECT name, value, 'missing', 0 FROM expected ANTI JOIN found USING (name, value)
