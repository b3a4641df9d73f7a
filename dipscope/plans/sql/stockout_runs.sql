WITH sold AS (
    SELECT *, dense_rank() OVER (PARTITION BY store_id ORDER BY date DESC) AS days_from_end
    FROM (SELECT DISTINCT store_id, product_name, date FROM sales_transactions WHERE units_sold > 0)
)
SELECT store_id, product_name, date AS last_sale_date, lead(date) OVER pair AS next_sale_date,
    days_from_end - lead(days_from_end, 1, 0) OVER pair - 1 AS missed_days
FROM sold
WINDOW pair AS (PARTITION BY store_id, product_name ORDER BY date)
QUALIFY missed_days >= 7
