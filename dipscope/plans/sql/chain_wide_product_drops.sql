WITH $compared,
places AS (
    SELECT product_name, region, store_id, sum(r1) AS w1, sum(r2) AS w2,
        round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS pct
    FROM compared
    GROUP BY GROUPING SETS ((product_name), (product_name, region), (product_name, store_id))
),
spread AS (
    SELECT product_name,
        count(pct) FILTER (region IS NOT NULL) AS regions_with_change,
        count(region) FILTER (pct < -20) AS regions_breaching,
        count(store_id) FILTER (w1 > 0 AND w2 <= 0) AS stores_stopped
    FROM places
    GROUP BY ALL
)
SELECT product_name, w1::DOUBLE AS w1_revenue, w2::DOUBLE AS w2_revenue, pct AS revenue_pct_change,
    regions_with_change, regions_breaching, stores_stopped,
    regions_breaching >= greatest(2, 0.75 * regions_with_change) AS chain_wide
FROM places JOIN spread USING (product_name)
WHERE region IS NULL AND store_id IS NULL AND pct < -20
