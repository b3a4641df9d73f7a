WITH due AS (
    SELECT *, unnest(['Morning', 'Afternoon', 'Evening']) AS shift
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT date) FROM sales_transactions)) AS date FROM stores
    )
),
spans AS (
    SELECT store_id, min(date) AS first_sale, max(date) AS last_sale
    FROM sales_transactions
    GROUP BY ALL
),
open_days AS (SELECT DISTINCT store_id, date, true AS traded FROM sales_transactions)
SELECT store_id, date, shift, region,
    CASE
        WHEN first_sale IS NULL THEN 'never_sold'
        WHEN date < first_sale THEN 'before_first_sale'
        WHEN date > last_sale THEN 'after_last_sale'
        WHEN traded THEN 'single_shift'
        ELSE 'whole_day'
    END AS kind
FROM (FROM due ANTI JOIN sales_transactions USING (store_id, date, shift))
LEFT JOIN spans USING (store_id)
LEFT JOIN open_days USING (store_id, date)
