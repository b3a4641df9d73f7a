-- Each feed message once; redeliveries are exact copies.
messages AS (SELECT DISTINCT * FROM sales_feed)
