WITH gaps AS (
    SELECT store_id, sent_at AS silent_from,
        lead(sent_at) OVER (PARTITION BY store_id ORDER BY sent_at) AS resumed_at,
        epoch_us(coalesce(resumed_at, (SELECT max(sent_at) FROM sales_feed))) - epoch_us(sent_at)
            AS micros
    FROM sales_feed
    WHERE store_id IS NOT NULL
)
SELECT store_id, silent_from, resumed_at, micros // 1000000 AS silent_seconds
FROM gaps
WHERE micros > 86400000000
