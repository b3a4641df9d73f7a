WITH $dated,
paired AS (
    SELECT *, if(sold_in < week_no, revenue, 0) AS r1, if(sold_in = week_no, revenue, 0) AS r2
    FROM dated JOIN weeks ON week_no BETWEEN sold_in AND sold_in + 1
),
candidates AS (
    SELECT week_no, region, category, sum(r1) AS w1, sum(r2) AS w2
    FROM paired
    GROUP BY week_no, region, category
    QUALIFY w1 > 0 AND 200 * w1 >= sum(w1) OVER (PARTITION BY week_no)
),
worst AS (
    SELECT DISTINCT ON (week_no) * FROM candidates
    ORDER BY week_no, 100 * (w2 - w1) / nullif(100 * w1, 0), region, category
),
inside AS (FROM paired SEMI JOIN worst USING (week_no, region, category)),
worst_stores AS (
    SELECT DISTINCT ON (week_no) week_no, store_id, sum(r1 - r2)::DOUBLE AS store_loss
    FROM inside GROUP BY ALL ORDER BY week_no, store_loss DESC, store_id
),
worst_products AS (
    SELECT DISTINCT ON (week_no) week_no, product_name, sum(r1 - r2)::DOUBLE AS product_loss
    FROM inside GROUP BY ALL ORDER BY week_no, product_loss DESC, product_name
)
SELECT week_no, region, category, w1::DOUBLE AS previous_revenue, w2::DOUBLE AS revenue,
    round(1000000 * (w2 - w1) / nullif(100 * w1, 0)) / 100 + 0 AS revenue_pct_change,
    store_id, store_loss, product_name, product_loss
FROM worst JOIN worst_stores USING (week_no) JOIN worst_products USING (week_no)
