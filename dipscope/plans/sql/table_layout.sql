WITH probes AS (
    SELECT unnest(['all', 'segment', 'week', 'segment_week', 'dates', 'store']) AS probe
)
SELECT probe, count(id) AS row_count, coalesce(sum(units_sold), 0)::BIGINT AS total_units,
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM probes
LEFT JOIN sales_transactions ON CASE probe
    WHEN 'all' THEN true
    WHEN 'segment' THEN region = 'Valdmere' AND category = 'Orchard Fruit'
    WHEN 'week' THEN week = 'Week_2'
    WHEN 'segment_week' THEN region = 'Valdmere' AND category = 'Orchard Fruit' AND week = 'Week_2'
    WHEN 'dates' THEN date BETWEEN '2026-03-02' AND '2026-03-04'
    ELSE store_id = 'Valdmere_S01'
END
GROUP BY probe
