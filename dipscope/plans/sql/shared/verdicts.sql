-- Where each segment's drop sits. Needs "changes".
verdicts AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(revenue_pct_change < -20, false) THEN 'no_anomaly'
            WHEN stores_broad AND products_broad THEN 'segment_wide'
            WHEN products_broad THEN 'store_specific'
            WHEN stores_broad THEN 'product_specific'
            ELSE 'mixed'
        END AS verdict
    FROM (
        SELECT region, category, any_value(s.pct) AS revenue_pct_change,
            count(m.pct) FILTER (m.level = 'store') AS stores_with_change,
            count(*) FILTER (m.level = 'store' AND m.pct < -20) AS stores_breaching,
            count(m.pct) FILTER (m.level = 'product') AS products_with_change,
            count(*) FILTER (m.level = 'product' AND m.pct < -20) AS products_breaching,
            stores_breaching >= greatest(1, 0.75 * stores_with_change) AS stores_broad,
            products_breaching >= greatest(1, 0.75 * products_with_change) AS products_broad
        FROM segments s JOIN members m USING (region, category)
        GROUP BY region, category
    )
)
