WITH $compared, $changes,
slots AS (
    SELECT region, category, isodow(date) AS weekday, shift, sum(r1) AS w1, sum(r2) AS w2
    FROM compared SEMI JOIN (FROM segments WHERE pct < -20) USING (region, category)
    WHERE week IN ('Week_1', 'Week_2')
    GROUP BY ALL
)
SELECT region, category, weekday, shift, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change
FROM slots
