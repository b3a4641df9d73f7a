WITH $compared, $changes
SELECT if(member IS NULL, level, 'segment_' || level) AS level,
    region, category, store_id, product_name,
    w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue, pct AS revenue_pct_change,
    100 * (w2 - w1) / (SELECT nullif(sum(r1), 0) FROM compared) + 0 AS contribution_points
FROM changes
