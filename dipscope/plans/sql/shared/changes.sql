-- Totals and changes at every drill level, and the worst segment. Needs "compared".
changes AS (
    SELECT
        CASE grouping(region, category, store_id, product_name)
            WHEN 15 THEN 'total' WHEN 7 THEN 'region' WHEN 11 THEN 'category'
            WHEN 3 THEN 'segment' WHEN 1 THEN 'store' ELSE 'product'
        END AS level,
        region, category, store_id, product_name, coalesce(store_id, product_name) AS member,
        sum(r1) AS w1, sum(r2) AS w2, sum(n1)::BIGINT AS u1, sum(n2)::BIGINT AS u2,
        100 * (w2 - w1) / nullif(100 * w1, 0) AS ratio,
        round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS pct,
        round(10000 * (u2 - u1) / nullif(u1, 0)) / 100 + 0 AS units_pct
    FROM compared
    GROUP BY GROUPING SETS (
        (), (region), (category), (region, category),
        (region, category, store_id), (region, category, product_name)
    )
    HAVING count(*) > 0
),
segments AS (SELECT * FROM changes WHERE level = 'segment'),
members AS (SELECT * FROM changes WHERE level IN ('store', 'product')),
worst AS (SELECT * FROM segments ORDER BY ratio NULLS LAST, region, category LIMIT 1)
