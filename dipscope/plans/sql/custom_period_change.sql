WITH totals AS (
    SELECT store_id, shift,
        sum(if(date BETWEEN '2026-02-23' AND '2026-03-22', revenue - cost, 0)) AS w1,
        sum(if(date BETWEEN '2026-03-23' AND '2026-04-19', revenue - cost, 0)) AS w2
    FROM sales_transactions
    GROUP BY ALL
)
SELECT store_id, shift, w1::DOUBLE AS baseline_profit, w2::DOUBLE AS current_profit,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS profit_pct_change,
    rank() OVER (PARTITION BY shift ORDER BY 100 * (w2 - w1) / nullif(100 * w1, 0) NULLS LAST)
        AS drop_rank
FROM totals
