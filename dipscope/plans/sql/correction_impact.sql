WITH $corrected,
$dated,
both_sides AS (
    SELECT region, category, revenue, is_after, unnest([0, 1]) AS ahead,
        floor((date - DATE '2026-02-23') / 7)::BIGINT + 1 AS sold_in
    FROM (
        SELECT *, false AS is_after FROM sales_transactions
        UNION ALL BY NAME
        SELECT *, true AS is_after FROM corrected
    )
),
weekly AS (
    SELECT region, category, sold_in + ahead AS week_no,
        sum(if(ahead = 1 AND NOT is_after, revenue, 0)) AS b1,
        sum(if(ahead = 0 AND NOT is_after, revenue, 0)) AS b2,
        sum(if(ahead = 1 AND is_after, revenue, 0)) AS a1,
        sum(if(ahead = 0 AND is_after, revenue, 0)) AS a2,
        round(1000000 * (b2 - b1) / nullif(100 * b1, 0)) / 100 AS pct_change_before,
        round(1000000 * (a2 - a1) / nullif(100 * a1, 0)) / 100 AS pct_change_after
    FROM both_sides
    GROUP BY region, category, week_no
)
SELECT region, category, week_no,
    b1::DOUBLE AS previous_before, b2::DOUBLE AS revenue_before, pct_change_before,
    a1::DOUBLE AS previous_after, a2::DOUBLE AS revenue_after, pct_change_after,
    CASE
        WHEN pct_change_before < -20 AND pct_change_after < -20 THEN 'stayed'
        WHEN pct_change_after < -20 THEN 'appeared'
        ELSE 'disappeared'
    END AS status
FROM weekly
WHERE week_no <= (SELECT max(sold_in) FROM dated)
    AND (pct_change_before < -20 OR pct_change_after < -20)
