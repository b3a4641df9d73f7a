WITH $corrected,
published AS (
    SELECT week, region, category, count(*) AS n, sum(units_sold) AS units, sum(revenue) AS amount
    FROM sales_transactions
    GROUP BY ALL
),
fresh AS (
    SELECT week, region, category, count(*) AS n, sum(units_sold) AS units, sum(revenue) AS amount
    FROM corrected
    GROUP BY ALL
)
SELECT week, region, category, coalesce(published.amount, 0)::DOUBLE AS revenue_before,
    coalesce(fresh.n, 0) AS transaction_count, coalesce(fresh.units, 0)::BIGINT AS total_units,
    coalesce(fresh.amount, 0)::DOUBLE AS total_revenue,
    (fresh.n, fresh.units, fresh.amount)
        IS DISTINCT FROM (published.n, published.units, published.amount) AS restated
FROM published FULL JOIN fresh USING (week, region, category)
