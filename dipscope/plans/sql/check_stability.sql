WITH $compared, $changes
SELECT region, category, pct AS revenue_pct_change,
    if(watched, -50, -15)::DOUBLE AS lower_pct, if(watched, -30, 15)::DOUBLE AS upper_pct,
    coalesce(ratio > lower_pct / 100 AND ratio < upper_pct / 100, false) AS passed
FROM (SELECT *, region = 'Valdmere' AND category = 'Orchard Fruit' AS watched FROM segments)
