WITH usual AS (
    SELECT product_name, list_sort(list(unit_price))[(count(*) + 1) // 2] AS middle
    FROM sales_transactions
    WHERE unit_price > 0
    GROUP BY ALL
)
SELECT id, date, store_id, product_name, unit_price::DOUBLE AS unit_price,
    middle::DOUBLE AS usual_price, (units_sold * (unit_price - middle))::DOUBLE AS revenue_effect
FROM sales_transactions JOIN usual USING (product_name)
WHERE 2 * unit_price < middle OR unit_price > 2 * middle
