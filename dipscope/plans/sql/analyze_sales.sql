WITH $compared, $changes
SELECT if(level = 'total', 'overall', level) AS level, region, category, member,
    w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue, pct AS revenue_pct_change,
    u1 AS w1_units, u2 AS w2_units, units_pct AS units_pct_change
FROM (
    FROM changes WHERE level = 'total'
    UNION ALL FROM changes SEMI JOIN worst USING (region, category)
)
