SELECT week, sum(revenue)::DOUBLE AS total_revenue, sum(units_sold)::BIGINT AS total_units
FROM sales_transactions
WHERE region = 'Valdmere' AND category = 'Orchard Fruit'
GROUP BY week
ORDER BY week
