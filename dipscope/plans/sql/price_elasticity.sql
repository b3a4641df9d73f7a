WITH used AS (
    SELECT listed.category, store_id, product_name,
        ln(sale.unit_price) - avg(ln(sale.unit_price)) OVER pair AS x,
        ln(units_sold) - avg(ln(units_sold)) OVER pair AS y,
        min(sale.unit_price) OVER pair < max(sale.unit_price) OVER pair AS varies
    FROM sales_transactions AS sale JOIN products AS listed USING (product_name)
    WHERE units_sold > 0 AND sale.unit_price > 0
        AND 2 * sale.unit_price >= listed.unit_price AND sale.unit_price <= 2 * listed.unit_price
    WINDOW pair AS (PARTITION BY store_id, product_name)
)
SELECT category, count(*) AS row_count,
    count(DISTINCT (store_id, product_name)) FILTER (varies) AS varying_pairs,
    if(varying_pairs > 0, sum(x * y) / sum(x * x), NULL) AS elasticity
FROM used
GROUP BY category
