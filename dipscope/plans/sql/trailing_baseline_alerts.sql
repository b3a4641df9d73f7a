WITH $dated,
totals AS (
    SELECT store_id, category, week_no,
        sum(if(sold_in < week_no, revenue, 0)) AS w1,
        4 * sum(if(sold_in = week_no, revenue, 0)) AS w2,
        round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS pct
    FROM dated JOIN weeks ON week_no BETWEEN sold_in AND sold_in + 4
    GROUP BY store_id, category, week_no
    HAVING count(DISTINCT sold_in) FILTER (sold_in < week_no) = 4
)
SELECT store_id, category, week_no, w1 / 4 AS baseline_revenue, w2 / 4 AS revenue,
    pct AS revenue_pct_change
FROM totals
WHERE w1 > 0 AND pct < -20
