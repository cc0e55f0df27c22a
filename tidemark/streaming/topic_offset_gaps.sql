-- Per topic partition: messages, offset range, missing offsets, and messages whose
-- producer time is earlier than that of the message at the next smaller offset.
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp" AS ts,
           lag("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts
    FROM topic_messages
)
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
       CAST(sum(CASE WHEN ts < prev_ts THEN 1 ELSE 0 END) AS BIGINT) AS backwards,
       timezone('UTC', min(ts)) AS first_ts, timezone('UTC', max(ts)) AS last_ts
FROM m GROUP BY topic, "partition"
