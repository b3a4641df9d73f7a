WITH $compared, $changes
SELECT region, category, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue,
    pct AS revenue_pct_change, coalesce(pct < -20, false) AS is_anomaly
FROM segments
