-- The first ten orders-feed messages by partition then offset, with decoded values.
SELECT CAST(row_number() OVER (ORDER BY "partition", "offset") AS INTEGER) AS rank,
       "partition", "offset", TRY(decode(value)) AS value_text
FROM (SELECT * FROM topic_messages WHERE topic = 'orders-feed'
      ORDER BY "partition", "offset" LIMIT 10)
