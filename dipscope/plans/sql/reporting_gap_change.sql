WITH $compared,
slots AS (
    SELECT *, count(DISTINCT week) OVER (PARTITION BY store_id, isodow(date), shift) = 2 AS kept
    FROM compared
    WHERE week IN ('Week_1', 'Week_2')
),
totals AS (
    SELECT region, category, sum(r1) AS w1, sum(r2) AS w2,
        sum(if(kept, r1, 0)) AS k1, sum(if(kept, r2, 0)) AS k2
    FROM slots
    GROUP BY ALL
)
SELECT region, category,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    k1::DOUBLE AS comparable_w1_revenue, k2::DOUBLE AS comparable_w2_revenue,
    round(1000000 * (k2 - k1) / nullif(100 * k1, 0)) / 100 + 0 AS comparable_pct_change,
    (w1 - k1)::DOUBLE AS unreported_revenue, (w2 - k2)::DOUBLE AS newly_reported_revenue
FROM totals
