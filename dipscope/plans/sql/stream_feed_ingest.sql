WITH $messages,
whole AS (SELECT message_id FROM messages WHERE COLUMNS(*) IS NOT NULL)
SELECT message_id, if(message_id IN (FROM whole), 'loaded', 'quarantined') AS outcome,
    date, store_id, product_name, revenue::DOUBLE AS revenue, sent_at::DATE - date AS days_late
FROM messages
