WITH $delivery,
both_sides AS (
    SELECT store_id, date, revenue, true AS in_csv FROM good_lines
    UNION ALL
    SELECT store_id, date, revenue, false FROM sales_transactions SEMI JOIN good_lines USING (date)
)
SELECT store_id, date,
    count(*) FILTER (in_csv) AS csv_rows, sum(if(in_csv, revenue, 0))::DOUBLE AS csv_revenue,
    count(*) FILTER (NOT in_csv) AS table_rows,
    sum(if(in_csv, 0, revenue))::DOUBLE AS table_revenue,
    CASE
        WHEN table_rows = 0 THEN 'only_csv' WHEN csv_rows = 0 THEN 'only_table'
        WHEN csv_rows <> table_rows THEN 'count_differs'
        WHEN csv_revenue <> table_revenue THEN 'revenue_differs'
        ELSE 'equal'
    END AS status
FROM both_sides
GROUP BY store_id, date
