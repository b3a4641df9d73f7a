WITH $compared, $changes,
described AS (
    SELECT *, [
        w1::VARCHAR, w2::VARCHAR, printf('%.2f', pct),
        u1::VARCHAR, u2::VARCHAR, printf('%.2f', units_pct)
    ] AS figures
    FROM changes
),
heads AS (
    SELECT section, string_split(replace(names, 'figures', figures), ' ') AS cells
    FROM (
        SELECT *, 'w1_revenue w2_revenue revenue_pct_change w1_units w2_units units_pct_change'
            AS figures
        FROM (VALUES
            ('overall_kpi', 'week total_revenue total_units transaction_count'),
            ('wow_change', 'region category figures drop_rank'),
            ('store_drilldown', 'store_id figures'),
            ('product_drilldown', 'product_name figures')
        ) AS sections(section, names)
    )
),
table_rows AS (
    SELECT section, 1::BIGINT AS position, cells FROM heads
    UNION ALL
    SELECT section, 2, ['---' FOR cell IN cells] FROM heads
    UNION ALL
    SELECT 'overall_kpi', 2 + row_number() OVER (ORDER BY week),
        [week, sum(revenue)::VARCHAR, sum(units_sold)::VARCHAR, count(*)::VARCHAR]
    FROM sales_transactions
    GROUP BY week
    UNION ALL
    SELECT 'wow_change', 2 + row_number() OVER (ORDER BY ratio NULLS LAST, region, category),
        [region, category] || figures || [(rank() OVER (ORDER BY ratio NULLS LAST))::VARCHAR]
    FROM described
    WHERE level = 'segment'
    UNION ALL
    SELECT level || '_drilldown',
        2 + row_number() OVER (PARTITION BY level ORDER BY ratio NULLS LAST, member),
        [member] || figures
    FROM described SEMI JOIN worst USING (region, category)
    WHERE level IN ('store', 'product')
)
SELECT section, position,
    '| ' || array_to_string([
        regexp_replace(replace(coalesce(cell, ''), '|', '\|'), '[\r\n]', ' ', 'g') FOR cell IN cells
    ], ' | ') || ' |' AS line
FROM table_rows
