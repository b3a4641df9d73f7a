WITH $delivery,
compared AS (
    SELECT *,
        if(week = 'Week_1', revenue, 0) AS r1, if(week = 'Week_2', revenue, 0) AS r2,
        if(week = 'Week_1', units_sold, 0) AS n1, if(week = 'Week_2', units_sold, 0) AS n2
    FROM good_lines SEMI JOIN good_files USING (file_name)
),
$changes,
worst_members AS (
    SELECT DISTINCT ON (level) level, member
    FROM members SEMI JOIN worst USING (region, category)
    ORDER BY level, ratio NULLS LAST, member
)
SELECT (SELECT count(*) FROM good_files) AS files_loaded,
    (SELECT count(DISTINCT file_name) FROM sales_csv_lines ANTI JOIN good_files USING (file_name))
        AS files_refused,
    (SELECT count(*) FROM compared) AS records_analysed,
    (SELECT pct FROM changes WHERE level = 'total') AS overall_pct_change,
    (SELECT region FROM worst) AS region,
    (SELECT category FROM worst) AS category,
    (SELECT pct FROM worst) AS revenue_pct_change,
    (SELECT member FROM worst_members WHERE level = 'store') AS worst_store,
    (SELECT member FROM worst_members WHERE level = 'product') AS worst_product
