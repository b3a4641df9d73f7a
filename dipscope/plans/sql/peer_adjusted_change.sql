WITH $compared, $changes,
pooled AS (
    SELECT *,
        sum(w1) OVER (PARTITION BY category) - w1 AS p1,
        sum(w2) OVER (PARTITION BY category) - w2 AS p2,
        sum(w1) OVER (PARTITION BY region) - w1 AS q1,
        sum(w2) OVER (PARTITION BY region) - w2 AS q2
    FROM segments
),
expected AS (
    SELECT *, (100 * w1)::HUGEINT * (100 * p2)::HUGEINT AS dividend,
        if(p1 > 0, (100 * p1)::HUGEINT, NULL) AS divisor,
        sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)) AS cents
    FROM pooled
)
SELECT region, category, pct AS revenue_pct_change,
    round(1000000 * (p2 - p1) / nullif(100 * p1, 0)) / 100 + 0 AS other_regions_pct_change,
    round(1000000 * (q2 - q1) / nullif(100 * q1, 0)) / 100 + 0 AS other_categories_pct_change,
    cents / 100 AS expected_revenue, (cents - (100 * w2)::HUGEINT) / 100 AS shortfall
FROM expected
WHERE w1 > 0
