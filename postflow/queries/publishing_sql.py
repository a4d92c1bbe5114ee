"""DuckDB reference SQL for the publishing queries."""

from postflow.queries.common_sql import (
    DELIVERIES,
    MATCHING,
    SINGLE_LINE_TEXT,
    floor_to,
    matches,
    to_epoch_millis,
)

PUBLISH_TEXT_STREAM = f"""
WITH {MATCHING}
SELECT 'tweets' AS topic, NULL::VARCHAR AS msg_key, {SINGLE_LINE_TEXT} AS payload FROM matching"""

PUBLISH_RECORD_STREAMS = f"""
WITH {MATCHING}
SELECT 'tweets_content' AS topic, id::VARCHAR AS msg_key,
       json_object('Id', id, 'text', {SINGLE_LINE_TEXT}, 'userScreenName', screen_name,
                   'tweetDate', {to_epoch_millis("created_at")})::VARCHAR AS payload
FROM matching
UNION ALL
SELECT 'tweets_info', id::VARCHAR,
       json_object('Id', id, 'favCount', favorite_count, 'retweetCount', retweet_count,
                   'tweetLang', lang, 'country', country)::VARCHAR
FROM matching"""

ROUTE_KEYWORDS_TO_TOPICS = f"""
WITH topics AS (SELECT topic, list(keyword) AS keywords FROM keyword_routes GROUP BY topic)
SELECT topic, {SINGLE_LINE_TEXT} AS payload
FROM statuses, topics
WHERE len(list_filter(keywords, lambda keyword: {matches("keyword")})) > 0"""

STREAM_SPLIT_LATE = f"""
WITH {MATCHING}
SELECT CASE WHEN created_at IS NULL THEN 'tweets_undated'
            WHEN received_at > created_at + INTERVAL 10 MINUTE THEN 'tweets_late'
            ELSE 'tweets' END AS topic,
       id::VARCHAR AS msg_key, {SINGLE_LINE_TEXT} AS payload
FROM matching"""

STREAM_DROP_REDELIVERIES = f"""
WITH {MATCHING}
SELECT id::VARCHAR AS msg_key, {SINGLE_LINE_TEXT} AS text, favorite_count, retweet_count
FROM matching
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at) = 1"""

BACKFILL_TEXT_TOPIC = f"""
WITH {MATCHING}
SELECT msg_key, hex(payload) AS payload_hex FROM topic_messages WHERE topic = 'tweets'
UNION ALL
SELECT NULL, hex(encode({SINGLE_LINE_TEXT})) FROM matching"""

SPLIT_STATUS_TABLES = f"""
WITH {MATCHING}
SELECT id, {SINGLE_LINE_TEXT} AS text, screen_name, {floor_to("created_at", 1000)} AS tweet_date,
       favorite_count AS fav_count, retweet_count, lang AS tweet_lang, country
FROM matching"""

PUBLISH_WITH_PROPERTIES = f"""
WITH {MATCHING},
sent AS (SELECT id::VARCHAR AS msg_key, {SINGLE_LINE_TEXT} AS payload, lang, country FROM matching)
SELECT msg_key, payload, 'lang' AS prop_name, lang AS prop_value FROM sent WHERE lang IS NOT NULL
UNION ALL
SELECT msg_key, payload, 'country', country FROM sent WHERE country IS NOT NULL
UNION ALL
SELECT msg_key, payload, NULL, NULL FROM sent WHERE lang IS NULL AND country IS NULL"""

PUBLISH_RAW_TEXT = """
SELECT NULL::VARCHAR AS msg_key, octet_length(encode(text)) AS payload_bytes,
       hex(encode(text)) AS payload_hex
FROM documents WHERE text IS NOT NULL"""

PUBLISH_UNKEYED_RECORDS = f"""
SELECT NULL::VARCHAR AS msg_key, o_orderkey, o_custkey, o_orderstatus, o_totalprice,
       {to_epoch_millis("o_orderdate")} AS o_orderdate_ms, o_orderpriority
FROM orders"""

PUBLISH_KEYED_RECORDS = f"""
SELECT user_id::VARCHAR AS msg_key, event_id, {to_epoch_millis("ts")} AS ts_ms, user_id, event_type, value, props
FROM events"""

MIRROR_NESTED_STATUSES = f"""
WITH {DELIVERIES}
SELECT id::VARCHAR AS msg_key, id, text, {floor_to("created_at", 1000)} AS created_at,
       favorite_count, retweet_count, lang, has_author, screen_name, has_place, country,
       {floor_to("received_at", 1000)} AS received_at
FROM deliveries"""

STREAM_WATCHLIST_ALERTS = f"""
WITH names AS (
    SELECT DISTINCT screen_name AS name FROM post_archive WHERE screen_name <> '' AND NOT contains(screen_name, ' '))
SELECT name AS msg_key, row_number() OVER (PARTITION BY name ORDER BY received_at, id) AS position_no,
       id AS post_id, {SINGLE_LINE_TEXT} AS payload
FROM statuses JOIN names ON contains(text, name)"""
