SELECT count(*) AS row_count, count(DISTINCT store_id) AS store_count,
    min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS day_count
FROM sales_transactions
