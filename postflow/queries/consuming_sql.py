"""DuckDB reference SQL for the expected results of the topic consumer queries."""

from postflow.queries.common_sql import (
    EXPORTED_LINES,
    LATEST_RECORDS,
    MESSAGES,
    SINGLE_LINE_TEXT,
    RECORDS,
    matches,
)

EXPORT_TOPIC_LINES = f"""
SELECT unnest({EXPORTED_LINES}) AS line_text FROM topic_messages WHERE topic = 'tweets'"""

EXPORT_IN_TOPIC_ORDER = f"""
WITH split AS (
    SELECT publish_time, message_id, {EXPORTED_LINES} AS lines FROM topic_messages WHERE topic = 'tweets'),
numbered AS (
    SELECT publish_time, message_id, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS place
    FROM split)
SELECT row_number() OVER (ORDER BY publish_time, message_id, place) AS line_no, line_text FROM numbered"""

READ_TOPIC_ENVELOPES = f"""
WITH {MESSAGES},
listed AS (
    SELECT *, unnest(CASE WHEN cardinality(props) > 0 THEN map_entries(props) ELSE [NULL] END) AS property
    FROM messages WHERE topic = 'tweets_info')
SELECT message_id, msg_key, publish_time, hex(payload) AS payload_hex,
       property.key AS prop_name, property.value AS prop_value
FROM listed"""

READ_SUBSCRIPTIONS = """
SELECT message_id, topic || '-subscription' AS subscription_name,
       coalesce(lower(sub_mode), 'exclusive') AS read_mode, msg_key, octet_length(payload) AS payload_bytes
FROM subscriptions JOIN topic_messages USING (topic)
WHERE read_mode IN ('shared', 'failover', 'exclusive')
  AND (read_until IS NULL OR publish_time > read_until)"""

DECODE_CONTENT_TOPIC = f"""
WITH {RECORDS}
SELECT message_id, decode_state, id, text, screen_name, tweet_date FROM content"""

DECODE_INFO_TOPIC = f"""
WITH {RECORDS}
SELECT message_id, decode_state, id, fav_count, retweet_count, tweet_lang, country FROM info"""

REFILTER_CONTENT_TOPIC = f"""
WITH {RECORDS}
SELECT id::VARCHAR AS msg_key, {SINGLE_LINE_TEXT} AS payload FROM valid_content WHERE {matches("'live'")}"""

DEAD_LETTER_BAD_RECORDS = f"""
WITH {RECORDS},
decoded AS (
    SELECT message_id, topic, msg_key, payload, doc, decode_state, id FROM content
    UNION ALL
    SELECT message_id, topic, msg_key, payload, doc, decode_state, id FROM info)
SELECT message_id, topic, msg_key, hex(payload) AS payload_hex,
       CASE WHEN decode_state = 'empty' THEN 'empty'
            WHEN doc IS NULL THEN 'not_object'
            WHEN decode_state = 'corrupt' THEN 'bad_field'
            WHEN id IS NULL THEN 'no_id'
            WHEN msg_key IS DISTINCT FROM id::VARCHAR THEN 'bad_key' END AS reason
FROM decoded WHERE payload IS NOT NULL AND reason IS NOT NULL"""

REJOIN_RECORD_TOPICS = f"""
WITH {LATEST_RECORDS}
SELECT coalesce(c.id, i.id) AS id, c.id IS NOT NULL AS has_content, i.id IS NOT NULL AS has_info,
       text, screen_name, tweet_date, fav_count, retweet_count, tweet_lang, country
FROM last_content c FULL JOIN last_info i ON c.id = i.id"""
