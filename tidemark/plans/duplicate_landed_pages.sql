-- Response pages whose feed rows repeat a position: rows landed, distinct positions,
-- and the largest number of rows sharing one position.
WITH landed AS (
    SELECT response_id, pos FROM order_feed
    UNION ALL SELECT response_id, pos FROM order_item_feed
    UNION ALL SELECT response_id, pos FROM payment_feed
    UNION ALL SELECT response_id, pos FROM product_feed
    UNION ALL SELECT response_id, pos FROM seller_feed
    UNION ALL SELECT response_id, pos FROM user_feed
    UNION ALL SELECT response_id, pos FROM feedback_feed
), per_pos AS (
    SELECT response_id, pos, count(*) AS n FROM landed GROUP BY response_id, pos
), per_page AS (
    SELECT response_id, sum(n) AS rows_landed, count(*) AS records, max(n) AS copies
    FROM per_pos GROUP BY response_id HAVING max(n) >= 2
)
SELECT a.endpoint, p.response_id, CAST(p.rows_landed AS BIGINT) AS rows_landed,
       CAST(p.records AS BIGINT) AS records, CAST(p.copies AS BIGINT) AS copies
FROM per_page p LEFT JOIN api_responses a ON a.response_id = p.response_id
