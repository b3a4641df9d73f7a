WITH $messages,
counted AS (
    SELECT region, category, date, revenue
    FROM messages
    WHERE region IS NOT NULL AND category IS NOT NULL AND revenue IS NOT NULL
        AND sent_at < date + INTERVAL 48 HOURS
),
sales AS (FROM counted UNION ALL SELECT region, category, date, revenue FROM sales_transactions),
checked AS (SELECT DISTINCT date AS day FROM counted WHERE date >= '2026-04-20'),
totals AS (
    SELECT region, category, day,
        sum(if(date < day, revenue, 0)) AS w1, sum(if(date = day, revenue, 0)) AS w2,
        round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS pct
    FROM sales JOIN checked ON day - date IN (0, 7)
    GROUP BY region, category, day
)
SELECT region, category, day AS date, w1::DOUBLE AS baseline_revenue, w2::DOUBLE AS revenue,
    pct AS revenue_pct_change
FROM totals
WHERE w1 > 0 AND pct < -20
