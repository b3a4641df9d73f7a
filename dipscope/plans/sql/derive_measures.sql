SELECT * EXCLUDE (amount) REPLACE (
    unit_price::DOUBLE AS unit_price, amount::DOUBLE AS revenue,
    round(amount * 0.35, 2)::DOUBLE AS cost
)
FROM (SELECT *, units_sold::DECIMAL(19, 0) * unit_price AS amount FROM sales_transactions)
