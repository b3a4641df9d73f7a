WITH $compared, $changes
SELECT region, category, pct AS revenue_pct_change FROM worst
