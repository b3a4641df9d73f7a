SELECT first_date + days::INTEGER AS date,
    'Week_' || (floor((date - DATE '2026-02-23') / 7)::BIGINT + 1) AS week
FROM (
    SELECT min(date) AS first_date, unnest(generate_series(0, max(date) - min(date))) AS days
    FROM sales_transactions
)
