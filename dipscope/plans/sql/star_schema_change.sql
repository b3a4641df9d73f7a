WITH order_lines AS (
    SELECT r_name, p_type, year(l_shipdate) AS shipped_in,
        try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM lineitem
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
    LEFT JOIN nation ON s_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
),
totals AS (
    SELECT r_name, p_type,
        coalesce(sum(amount) FILTER (shipped_in = 1999), 0) AS w1,
        coalesce(sum(amount) FILTER (shipped_in = 2000), 0) AS w2
    FROM order_lines
    GROUP BY ALL
)
SELECT r_name AS region, p_type AS category,
    w1::DOUBLE AS baseline_revenue, w2::DOUBLE AS current_revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    rank() OVER (ORDER BY 100 * (w2 - w1) / nullif(100 * w1, 0) NULLS LAST) AS drop_rank
FROM totals
