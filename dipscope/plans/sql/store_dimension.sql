WITH sizes AS (SELECT region, max(count(*)) OVER () AS largest FROM stores GROUP BY region)
SELECT region, printf('%s_S%02d', region, unnest(generate_series(1, largest))) AS store_id
FROM sizes
