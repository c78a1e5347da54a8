SELECT (enqueued_at AT TIME ZONE 'UTC')::DATE AS queue_date,
       count(DISTINCT message_id) AS push_count, count(*) AS pop_count,
       count(DISTINCT message_id) FILTER (channel = 'in') AS in_messages,
       count(DISTINCT message_id) FILTER (channel = 'out') AS out_messages,
       push_count - in_messages - out_messages AS mismatched_messages
FROM queue_messages
GROUP BY 1
