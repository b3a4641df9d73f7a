WITH offers AS (
    SELECT 0::BIGINT AS attempt, 'sales_transactions' AS source, count(*) AS offered_rows,
        count(*) AS whole_rows, sum(revenue) AS amount
    FROM sales_transactions
    UNION ALL
    SELECT 1, 'sales_feed', count(*),
        (SELECT count(*) FROM sales_feed WHERE COLUMNS(*) IS NOT NULL), sum(revenue)
    FROM sales_feed
    UNION ALL
    SELECT 2, 'sales_prior_load', count(*),
        (SELECT count(*) FROM sales_prior_load WHERE COLUMNS(*) IS NOT NULL), sum(revenue)
    FROM sales_prior_load
)
SELECT offer.attempt, offer.source, offer.offered_rows,
    offer.offered_rows - offer.whole_rows AS offending_rows, offending_rows = 0 AS accepted,
    held.offered_rows AS stored_rows, coalesce(held.amount, 0)::DOUBLE AS stored_revenue
FROM offers AS offer
ASOF JOIN (FROM offers WHERE whole_rows = offered_rows) AS held ON offer.attempt >= held.attempt
WHERE offer.attempt > 0
