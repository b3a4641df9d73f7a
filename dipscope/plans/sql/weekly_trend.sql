WITH $dated,
totals AS (
    SELECT region, category, week_no,
        sum(if(sold_in < week_no, revenue, 0)) AS w1, sum(if(sold_in = week_no, revenue, 0)) AS w2,
        round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS pct
    FROM dated JOIN weeks ON week_no BETWEEN sold_in AND sold_in + 1
    WHERE week_no > (SELECT min(week_no) FROM weeks)
    GROUP BY region, category, week_no
)
SELECT region, category, week_no, w1::DOUBLE AS previous_revenue, w2::DOUBLE AS revenue,
    pct AS revenue_pct_change, coalesce(pct < -20, false) AS is_anomaly,
    rank() OVER (PARTITION BY week_no ORDER BY 100 * (w2 - w1) / nullif(100 * w1, 0) NULLS LAST)
        AS drop_rank
FROM totals
