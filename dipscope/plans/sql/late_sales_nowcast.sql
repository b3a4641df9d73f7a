WITH $messages,
span AS (SELECT min(sent_at)::DATE AS first_day, max(sent_at)::DATE AS today FROM messages),
used AS (
    SELECT *, sent_at::DATE - date AS delay, today - date AS age_days
    FROM messages, span
    WHERE region IS NOT NULL AND category IS NOT NULL AND revenue IS NOT NULL
        AND date BETWEEN first_day AND today
),
shares AS (
    SELECT age, sum(if(delay <= age, revenue, 0)) AS arrived, arrived / sum(revenue) AS arrived_share
    FROM used, range(7) AS ages(age)
    WHERE age_days >= 7
    GROUP BY age
    HAVING arrived > 0 AND sum(revenue) > 0
)
SELECT region, category, date, age_days, sum(revenue)::DOUBLE AS reported_revenue, arrived_share,
    reported_revenue / arrived_share AS estimated_revenue
FROM used LEFT JOIN shares ON age = age_days
WHERE age_days < 7
GROUP BY region, category, date, age_days, arrived_share
