WITH $compared, $changes, $verdicts
SELECT *,
    format(
        '{:,} records analysed. Overall revenue change: {}. Weakest segment: {} / {} ({}); {}.',
        records_analysed,
        coalesce(printf('%+.2f%%', overall_pct_change), 'no baseline'),
        region, category,
        coalesce(printf('%+.2f%%', revenue_pct_change), 'no baseline'),
        CASE verdict
            WHEN 'no_anomaly' THEN 'no segment is past the alert threshold'
            WHEN 'segment_wide' THEN 'the drop runs through most of its stores and products'
            WHEN 'store_specific' THEN 'the drop sits in some of its stores'
            WHEN 'product_specific' THEN 'the drop sits in some of its products'
            ELSE 'the drop sits in some products of some stores'
        END
    ) AS headline
FROM (
    SELECT (SELECT count(*) FROM sales_transactions) AS records_analysed,
        (SELECT pct FROM changes WHERE level = 'total') AS overall_pct_change,
        region, category, revenue_pct_change, verdict
    FROM verdicts SEMI JOIN worst USING (region, category)
)
