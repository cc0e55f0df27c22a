-- Every message classified by its value (tombstone, invalid UTF-8 or ok), with the
-- value and key decoded exactly when they are valid UTF-8.
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN TRY(decode(value)) IS NULL THEN 'invalid_utf8'
            ELSE 'ok' END AS state,
       TRY(decode(value)) AS value_text,
       TRY(decode("key")) AS key_text
FROM topic_messages
