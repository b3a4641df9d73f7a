WITH $delivery,
traced AS (
    SELECT file_name, revenue, min(file_name) OVER (
        PARTITION BY date, week, region, store_id, category, product_name, shift, units_sold,
            unit_price, revenue, cost
    ) AS origin
    FROM good_lines
),
sources AS (
    SELECT file_name, origin AS source_file FROM traced
    WHERE origin <> file_name
    GROUP BY file_name, origin
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, origin) = 1
)
SELECT file_name, count(*) AS row_count, count(*) FILTER (origin <> file_name) AS resent_rows,
    sum(if(origin <> file_name, revenue, 0))::DOUBLE AS resent_revenue, source_file,
    CASE resent_rows WHEN 0 THEN 'new' WHEN row_count THEN 'copy' ELSE 'overlap' END AS status
FROM traced LEFT JOIN sources USING (file_name)
GROUP BY file_name, source_file
