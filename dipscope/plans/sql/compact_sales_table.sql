WITH $corrected
SELECT store_id, date, count(*) AS rows_before, sum(revenue)::DOUBLE AS revenue_before,
    count(*) AS physical_rows, count(*) AS row_count, sum(units_sold)::BIGINT AS total_units,
    sum(revenue)::DOUBLE AS total_revenue
FROM corrected
GROUP BY store_id, date
