SELECT *, unnest(['Morning', 'Afternoon', 'Evening']) AS shift
FROM (SELECT *, unnest((SELECT list(DISTINCT date) FROM sales_transactions)) AS date FROM stores)
