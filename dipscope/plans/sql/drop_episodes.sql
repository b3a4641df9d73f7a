WITH daily AS (
    SELECT region, category, date, sum(revenue) AS amount FROM sales_transactions GROUP BY ALL
),
checked AS (
    SELECT region, category, later.date, amount AS baseline
    FROM daily
    JOIN (SELECT DISTINCT date FROM daily WHERE date > '2026-03-01') AS later
        ON isodow(daily.date) = isodow(later.date)
    WHERE daily.date BETWEEN '2026-02-23' AND '2026-03-01'
),
low AS (
    SELECT region, category, date, baseline - coalesce(amount, 0) AS lost,
        date - (row_number() OVER (PARTITION BY region, category ORDER BY date))::INTEGER AS run
    FROM checked LEFT JOIN daily USING (region, category, date)
    WHERE baseline > 0 AND 5 * coalesce(amount, 0) < 4 * baseline
)
SELECT region, category, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
    sum(lost)::DOUBLE AS shortfall, max(date) = (SELECT max(date) FROM daily) AS ongoing
FROM low
GROUP BY region, category, run
HAVING count(*) >= 2
