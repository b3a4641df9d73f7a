WITH $delivery
SELECT file_name, line_no, outcome, date, store_id, product_name, units_sold,
    revenue::DOUBLE AS revenue
FROM good_lines
UNION ALL BY NAME
SELECT file_name, line_no, outcome FROM data_lines WHERE outcome <> 'loaded'
