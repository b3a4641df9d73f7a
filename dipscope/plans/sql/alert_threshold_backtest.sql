WITH $dated,
cases AS (
    SELECT store_id, category, week_no,
        sum(if(sold_in < week_no, revenue, 0)) AS w1, sum(if(sold_in = week_no, revenue, 0)) AS w2,
        round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 AS pct
    FROM dated JOIN weeks ON week_no BETWEEN sold_in AND sold_in + 1
    WHERE week_no > (SELECT min(week_no) FROM weeks)
    GROUP BY store_id, category, week_no
),
settled AS (
    SELECT store_id, category, week, avg((cause <> 'no_fault')::INTEGER) >= 0.5 AS fault
    FROM drop_reviews
    WHERE cause IS NOT NULL
    GROUP BY ALL
),
trials AS (
    SELECT pct, fault, unnest(range(-50, 0, 5))::DOUBLE AS threshold_pct
    FROM (SELECT *, 'Week_' || week_no AS week FROM cases)
    FULL JOIN settled USING (store_id, category, week)
)
SELECT threshold_pct, count(*) FILTER (pct < threshold_pct) AS alerts,
    count(*) FILTER (pct < threshold_pct AND fault) AS caught,
    count(*) FILTER (fault) - caught AS missed,
    count(*) FILTER (pct < threshold_pct AND NOT fault) AS false_alarms,
    caught / nullif(caught + false_alarms, 0) AS precision,
    caught / nullif(caught + missed, 0) AS recall
FROM trials
GROUP BY threshold_pct
ORDER BY threshold_pct
