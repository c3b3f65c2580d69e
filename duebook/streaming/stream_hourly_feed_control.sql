SELECT date_trunc('hour', timezone('UTC', changed_at)) AS hour_start, change_type,
       count(*) AS delivery_count, count(DISTINCT change_id) AS change_count,
       count(DISTINCT change_id) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_count
FROM transaction_feed
WHERE changed_at IS NOT NULL
GROUP BY ALL
