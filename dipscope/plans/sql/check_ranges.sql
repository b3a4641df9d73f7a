WITH checked AS (
    SELECT 'sales_transactions' AS table_name, 'units_at_least_1' AS rule, count(*) AS rows_checked,
        count(*) FILTER (units_sold >= 1) AS met, count(units_sold) AS filled,
        min(units_sold)::DOUBLE AS lowest_value
    FROM sales_transactions
    UNION ALL
    SELECT 'sales_transactions', 'revenue_positive', count(*),
        count(*) FILTER (revenue > 0), count(revenue), min(revenue)
    FROM sales_transactions
    UNION ALL
    SELECT 'sales_feed', 'units_at_least_1', count(*),
        count(*) FILTER (units_sold >= 1), count(units_sold), min(units_sold)
    FROM sales_feed
    UNION ALL
    SELECT 'sales_feed', 'revenue_positive', count(*),
        count(*) FILTER (revenue > 0), count(revenue), min(revenue)
    FROM sales_feed
)
SELECT table_name, rule, rows_checked, rows_checked - met AS violations,
    rows_checked - filled AS null_values, lowest_value, met = rows_checked AS passed
FROM checked
