WITH $delivery,
delivered AS (
    SELECT store_id, date, count(*) AS n, sum(units_sold) AS units, sum(revenue) AS amount
    FROM good_lines
    GROUP BY ALL
),
held AS (
    SELECT store_id, date, count(*) AS n, sum(units_sold) AS units, sum(revenue) AS amount
    FROM sales_transactions
    GROUP BY ALL
)
SELECT store_id, date,
    CASE WHEN delivered.n IS NULL THEN 'kept' WHEN held.n IS NULL THEN 'added' ELSE 'replaced' END
        AS outcome,
    coalesce(held.n, 0) AS rows_before, coalesce(delivered.n, held.n) AS row_count,
    coalesce(delivered.units, held.units)::BIGINT AS total_units,
    coalesce(delivered.amount, held.amount)::DOUBLE AS total_revenue
FROM held FULL JOIN delivered USING (store_id, date)
