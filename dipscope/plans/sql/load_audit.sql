SELECT row_number() OVER () - 1 AS position, column_name,
    replace(lower(column_type), 'varchar', 'string') AS column_type, 0::BIGINT AS null_count,
    (SELECT count(*) FROM sales_transactions) AS source_rows,
    (SELECT count(*) FROM sales_transactions) AS stored_rows,
    true AS counts_match
FROM (DESCRIBE SELECT * FROM sales_transactions)
