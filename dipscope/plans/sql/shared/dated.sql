-- Each sale with the number of the week that its date falls in, and all numbers in use.
dated AS (
    SELECT *, floor((date - DATE '2026-02-23') / 7)::BIGINT + 1 AS sold_in FROM sales_transactions
),
weeks AS (SELECT unnest(generate_series(min(sold_in), max(sold_in))) AS week_no FROM dated)
