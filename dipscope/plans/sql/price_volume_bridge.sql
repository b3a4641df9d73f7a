WITH $compared,
by_product AS (
    SELECT region, category, sum(r1) AS w1, sum(r2) AS w2, sum(n1) AS u1, sum(n2) AS u2,
        u1 > 0 AND u2 > 0 AS continues
    FROM compared
    GROUP BY region, category, product_name
),
totals AS (
    SELECT region, category, sum(w2 - w1) AS revenue_change,
        sum(w1) FILTER (continues) AS old_revenue, sum(w2) FILTER (continues) AS new_revenue,
        sum(u1) FILTER (continues) AS old_units, sum(u2) FILTER (continues) AS new_units,
        sum(u2 * w1::DOUBLE / u1) FILTER (continues) AS at_old_prices,
        sum(w2 - w1) FILTER (NOT continues) AS range_change
    FROM by_product
    GROUP BY ALL
),
effects AS (
    SELECT *, (new_units - old_units) * old_revenue::DOUBLE / old_units AS volume,
        at_old_prices - new_units * old_revenue::DOUBLE / old_units AS mix,
        new_revenue - at_old_prices AS price
    FROM totals
)
SELECT region, category, revenue_change::DOUBLE AS revenue_change,
    if(abs(volume) >= 0.0001, volume, 0) AS volume_effect,
    if(abs(mix) >= 0.0001, mix, 0) AS mix_effect,
    if(abs(price) >= 0.0001, price, 0) AS price_effect,
    coalesce(range_change, 0)::DOUBLE AS range_effect
FROM effects
