WITH $compared, $changes,
fenced AS (
    SELECT *, count(*) OVER peers AS peer_count,
        quantile_cont(points, 0.25) OVER peers AS low,
        quantile_cont(points, 0.75) OVER peers AS high
    FROM (SELECT *, round(100 * pct) AS points FROM members WHERE pct IS NOT NULL)
    WINDOW peers AS (PARTITION BY region, category, level)
)
SELECT region, category, level, member, pct AS revenue_pct_change,
    low / 100 AS q1, high / 100 AS q3, if(points < low, 'low', 'high') AS side
FROM fenced
WHERE peer_count >= 4 AND points NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
