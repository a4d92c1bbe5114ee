"""DuckDB reference SQL for the end-to-end pipelines and recovery scenarios."""

from postflow.queries.common_sql import (
    EXPORTED_LINES,
    FEED,
    MATCHES_STREAM,
    MATCHING,
    MESSAGES,
    SINGLE_LINE_TEXT,
    floor_to,
    json_integer,
    to_utc,
)

INGEST_FEED_STATUSES = f"""
WITH {FEED}
SELECT line_id, kind, id, text, created_at, favorite_count, retweet_count, lang, screen_name, country
FROM feed WHERE kind = 'status'
UNION ALL BY NAME
SELECT line_id, kind FROM feed WHERE kind <> 'status'"""

FEED_TO_LINE_EXPORT = f"""
WITH {FEED}
SELECT {SINGLE_LINE_TEXT} AS line_text FROM feed WHERE kind = 'status' AND {MATCHES_STREAM}"""

FEED_TO_TYPED_READERS = f"""
WITH {FEED}, matching AS (SELECT * FROM feed WHERE kind = 'status' AND {MATCHES_STREAM})
SELECT 'tweets_content' AS topic, id::VARCHAR AS msg_key, id, {SINGLE_LINE_TEXT} AS text, screen_name,
       {floor_to("created_at", 1000)} AS tweet_date
FROM matching
UNION ALL BY NAME
SELECT 'tweets_info' AS topic, id::VARCHAR AS msg_key, id, favorite_count AS fav_count, retweet_count,
       lang AS tweet_lang, country
FROM matching"""

RESUME_TOPIC_EXPORT = f"""
WITH {MESSAGES}
SELECT CASE WHEN publish_time < TIMESTAMP '2024-03-07' THEN 1 ELSE 3 END AS run_no,
       unnest({EXPORTED_LINES}) AS line_text
FROM messages WHERE topic = 'tweets'"""

RESTART_RECORD_PUBLISHER = f"""
WITH {MATCHING},
per_key AS (
    SELECT id::VARCHAR AS msg_key, count(*) FILTER (received_at < TIMESTAMP '2024-03-07') AS early,
           count(*) AS total
    FROM matching GROUP BY id)
SELECT unnest(['tweets_content', 'tweets_info']) AS topic, msg_key, early AS after_crash,
       early AS after_idle, total AS after_rest, total AS delivered
FROM per_key"""

READ_IN_SEND_ORDER = f"""
WITH {MATCHING},
numbered AS (SELECT *, row_number() OVER (ORDER BY received_at, id) AS position_no FROM matching),
sent AS (SELECT *, position_no = max(position_no) OVER (PARTITION BY id) AS is_current FROM numbered)
SELECT 'tweets_content' AS topic, position_no, id::VARCHAR AS msg_key, {SINGLE_LINE_TEXT} AS text,
       NULL::INT AS fav_count, NULL::INT AS retweet_count, is_current
FROM sent
UNION ALL
SELECT 'tweets_info', position_no, id::VARCHAR, NULL, favorite_count, retweet_count, is_current FROM sent"""

FEED_TO_POST_ARCHIVE = f"""
WITH {FEED},
archive AS (
    SELECT * REPLACE ({to_utc("tweet_date")} AS tweet_date, {to_utc("updated_at")} AS updated_at) FROM post_archive),
last_lines AS (
    SELECT id, {SINGLE_LINE_TEXT} AS text, screen_name, {floor_to("created_at", 1000)} AS tweet_date,
           favorite_count AS fav_count, retweet_count, lang AS tweet_lang, country,
           {to_utc("landed_at")} AS updated_at
    FROM feed WHERE kind = 'status' AND {MATCHES_STREAM}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1),
candidates AS (SELECT *, true AS loaded FROM archive UNION ALL BY NAME SELECT *, false AS loaded FROM last_lines)
SELECT id, text, screen_name, tweet_date, fav_count, retweet_count, tweet_lang, country, updated_at
FROM candidates ANTI JOIN (SELECT {json_integer("delete.status.id")} AS id FROM feed_documents) USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded DESC) = 1"""

RAW_FILES_TO_CURRENT_POSTS = f"""
WITH {FEED},
sent AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_id) AS place
    FROM feed WHERE kind = 'status' AND {MATCHES_STREAM})
SELECT id, place AS content_position, place AS info_position, {SINGLE_LINE_TEXT} AS text, screen_name,
       {floor_to("created_at", 1000)} AS tweet_date, favorite_count AS fav_count, retweet_count,
       lang AS tweet_lang, country
FROM sent QUALIFY place = max(place) OVER (PARTITION BY id)"""
