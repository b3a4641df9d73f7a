WITH $compared, $changes, $verdicts
SELECT * EXCLUDE (stores_broad, products_broad) FROM verdicts
