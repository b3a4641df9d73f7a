WITH $dated,
derived AS (
    SELECT *, units_sold::DECIMAL(19, 0) * unit_price AS due_revenue,
        round(revenue::DECIMAL(30, 2) * 0.35, 2) AS due_cost, 'Week_' || sold_in AS expected_week
    FROM dated
)
SELECT id, due_revenue::DOUBLE AS expected_revenue, due_cost::DOUBLE AS expected_cost,
    expected_week, revenue = due_revenue AS revenue_ok, cost = due_cost AS cost_ok,
    week = expected_week AS week_ok
FROM derived
WHERE NOT (revenue_ok AND cost_ok AND week_ok)
