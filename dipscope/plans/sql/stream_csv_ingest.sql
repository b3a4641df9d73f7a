WITH $delivery
SELECT file_name, count(*) FILTER (outcome = 'loaded') AS rows_loaded,
    count(*) FILTER (outcome <> 'loaded') AS rows_rejected,
    sum(if(outcome = 'loaded', units_sold, 0))::BIGINT AS total_units,
    sum(if(outcome = 'loaded', revenue, 0))::DOUBLE AS total_revenue
FROM data_lines
GROUP BY file_name
