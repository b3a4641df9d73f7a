WITH $messages
SELECT week, store_id, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(sum(units_sold), 0)::BIGINT AS total_units, count(*) AS transaction_count
FROM messages
GROUP BY ALL
