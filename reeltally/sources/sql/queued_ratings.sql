-- The ratings of the accepted inbound messages, each message once.
WITH accepted AS (
    SELECT DISTINCT message_id, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM queue_messages
    WHERE channel = 'in'
), items AS (
    SELECT message_id, coalesce(body ->> '$.ingestion_event.run_id', 'local-run') AS run_id,
           unnest(json_extract(body, '$.ratings[*]')) AS item,
           generate_subscripts(json_extract(body, '$.ratings[*]'), 1)::INTEGER AS item_no
    FROM accepted
    WHERE json_type(body, '$.ratings') = 'ARRAY'
)
SELECT message_id, item_no, run_id,
       CASE WHEN json_type(item, '$.user_id') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.user_id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(item, '$.movie_id') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.movie_id' AS BIGINT) END AS movie_id,
       CASE WHEN json_type(item, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(item ->> '$.rating' AS DOUBLE) END AS rating,
       CASE WHEN json_type(item, '$.rating_ts') LIKE '%BIGINT'
            THEN TRY_CAST(item ->> '$.rating_ts' AS BIGINT) END AS rating_ts
FROM items
