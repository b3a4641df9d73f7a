WITH $messages,
totals AS (
    SELECT region, category,
        coalesce(sum(revenue) FILTER (week = 'Week_9'), 0) AS w1,
        coalesce(sum(revenue) FILTER (week = 'Week_10'), 0) AS w2,
        coalesce(sum(units_sold) FILTER (week = 'Week_9'), 0)::BIGINT AS u1,
        coalesce(sum(units_sold) FILTER (week = 'Week_10'), 0)::BIGINT AS u2
    FROM messages
    WHERE region IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT region, category, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    u1 AS w1_units, u2 AS w2_units,
    round(10000 * (u2 - u1) / nullif(u1, 0)) / 100 + 0 AS units_pct_change,
    rank() OVER (ORDER BY 100 * (w2 - w1) / nullif(100 * w1, 0) NULLS LAST) AS drop_rank
FROM totals
