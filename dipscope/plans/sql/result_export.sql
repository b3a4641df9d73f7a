WITH $compared,
result AS (
    SELECT store_id, category, sum(r1) AS w1, sum(r2) AS w2,
        round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS pct
    FROM compared
    GROUP BY store_id, category
)
SELECT 1::BIGINT AS position,
    '| store_id | category | w1_revenue | w2_revenue | revenue_pct_change |' AS line
UNION ALL
SELECT 2, '| --- | --- | --- | --- | --- |'
UNION ALL
SELECT 2 + row_number() OVER (ORDER BY pct NULLS LAST, store_id, category),
    regexp_replace(
        format(
            '| {} | {} | {} | {} | {} |',
            replace(store_id, '|', '\|'), replace(category, '|', '\|'),
            w1::VARCHAR, w2::VARCHAR, coalesce(printf('%.2f', pct), '')
        ),
        '[\r\n]', ' ', 'g'
    )
FROM result
