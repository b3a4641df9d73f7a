SELECT week, sum(revenue)::DOUBLE AS total_revenue, sum(units_sold)::BIGINT AS total_units,
    count(*) AS transaction_count
FROM sales_transactions
GROUP BY week
ORDER BY week
