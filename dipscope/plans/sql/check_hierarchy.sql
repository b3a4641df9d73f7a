SELECT if(listed.region IS NULL, 'unknown_store', 'wrong_region') AS problem, store_id AS member,
    sale.region AS booked_under, listed.region AS listed_under,
    count(*) AS row_count, sum(revenue)::DOUBLE AS total_revenue
FROM sales_transactions AS sale LEFT JOIN stores AS listed USING (store_id)
WHERE sale.region IS DISTINCT FROM listed.region
GROUP BY ALL
UNION ALL
SELECT if(listed.category IS NULL, 'unknown_product', 'wrong_category'), product_name,
    sale.category, listed.category, count(*), sum(revenue)::DOUBLE
FROM sales_transactions AS sale LEFT JOIN products AS listed USING (product_name)
WHERE sale.category IS DISTINCT FROM listed.category
GROUP BY ALL
