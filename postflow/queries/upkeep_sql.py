"""DuckDB reference queries for the expected state of topics and the post archive after maintenance."""

from postflow.queries.common_sql import (
    FEED_DOCUMENTS,
    LATEST_RECORDS,
    MESSAGES,
    SINGLE_LINE_TEXT,
    RECORDS,
    floor_to,
    json_integer,
    to_utc,
)
from postflow.schemas import CONTENT_RECORD, INFO_RECORD

_ARCHIVE = f"""archive AS (
    SELECT * REPLACE ({to_utc("tweet_date")} AS tweet_date, {to_utc("updated_at")} AS updated_at)
    FROM post_archive)"""

COMPACT_KEYED_TOPICS = f"""
WITH {MESSAGES}
SELECT message_id, topic, msg_key, publish_time, hex(payload) AS payload_hex
FROM messages
QUALIFY msg_key IS NULL OR (payload IS NOT NULL AND
    row_number() OVER (PARTITION BY topic, msg_key ORDER BY publish_time DESC, message_id DESC) = 1)"""

EXPIRE_READ_MESSAGES = f"""
WITH {MESSAGES}
SELECT message_id, topic, msg_key, publish_time, octet_length(payload) AS payload_bytes
FROM messages m
WHERE publish_time >= (SELECT max(publish_time) FROM messages) - INTERVAL 72 HOUR
   OR EXISTS (SELECT 1 FROM subscriptions s WHERE s.topic = m.topic
              AND (read_until IS NULL OR {to_utc("read_until")} < m.publish_time))"""

REWRITE_TOPICS_BY_DAY = f"""
WITH {MESSAGES}
SELECT message_id, topic, publish_time::DATE AS utc_day, msg_key, publish_time,
       hex(payload) AS payload_hex, cardinality(props)::INT AS prop_count
FROM messages"""

REPLAY_TOPIC_RANGE = f"""
WITH {MESSAGES}
SELECT message_id AS source_id, topic || '_replay' AS topic, msg_key, hex(payload) AS payload_hex,
       len(list_distinct(list_append(map_keys(props), 'replay_of')))::INT AS prop_count
FROM messages
WHERE publish_time >= TIMESTAMP '2024-03-06' AND publish_time < TIMESTAMP '2024-03-08'"""

RETRACT_DELETED_POSTS = f"""
WITH {FEED_DOCUMENTS}
SELECT topic, msg_key, NULL::BIGINT AS payload_bytes
FROM topic_messages
WHERE topic IN ('tweets_content', 'tweets_info')
  AND msg_key IN (SELECT ({json_integer("delete.status.id")})::VARCHAR FROM feed_documents)
QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY publish_time DESC, message_id DESC) = 1
    AND payload IS NOT NULL"""

UPSERT_POST_ARCHIVE = f"""
WITH {LATEST_RECORDS}, {_ARCHIVE},
new_content AS (
    SELECT c.* FROM last_content c LEFT JOIN archive a USING (id)
    WHERE a.id IS NULL OR publish_time > updated_at),
new_info AS (
    SELECT i.* FROM last_info i LEFT JOIN archive a USING (id)
    WHERE a.id IS NULL OR publish_time > updated_at),
ids AS (SELECT id FROM archive UNION SELECT id FROM new_content UNION SELECT id FROM new_info)
SELECT ids.id,
       if(c.id IS NULL, a.text, c.text) AS text,
       if(c.id IS NULL, a.screen_name, c.screen_name) AS screen_name,
       if(c.id IS NULL, a.tweet_date, c.tweet_date) AS tweet_date,
       if(i.id IS NULL, a.fav_count, i.fav_count) AS fav_count,
       if(i.id IS NULL, a.retweet_count, i.retweet_count) AS retweet_count,
       if(i.id IS NULL, a.tweet_lang, i.tweet_lang) AS tweet_lang,
       if(i.id IS NULL, a.country, i.country) AS country,
       greatest(a.updated_at, c.publish_time, i.publish_time) AS updated_at,
       CASE WHEN a.id IS NULL THEN 'inserted'
            WHEN c.id IS NULL AND i.id IS NULL THEN 'kept' ELSE 'updated' END AS outcome
FROM ids
LEFT JOIN archive a ON a.id = ids.id
LEFT JOIN new_content c ON c.id = ids.id
LEFT JOIN new_info i ON i.id = ids.id"""

APPLY_DELETE_NOTICES = f"""
WITH {FEED_DOCUMENTS}, {_ARCHIVE},
notices AS (SELECT {json_integer("delete.status.id")} AS id FROM feed_documents)
SELECT id, text, screen_name, tweet_date, fav_count, retweet_count, tweet_lang, country, updated_at
FROM archive ANTI JOIN notices USING (id)"""

SUBSCRIBE_AFTER_UPKEEP = f"""
WITH {MESSAGES},
compacted AS (
    SELECT * FROM messages WHERE publish_time < TIMESTAMP '2024-03-08'
    QUALIFY msg_key IS NULL OR (payload IS NOT NULL AND
        row_number() OVER (PARTITION BY topic, msg_key ORDER BY publish_time DESC, message_id DESC) = 1)),
received AS (
    SELECT 'old' AS subscriber, * FROM messages
    UNION ALL SELECT 'new', * FROM compacted WHERE publish_time >= TIMESTAMP '2024-03-05'
    UNION ALL SELECT 'new', * FROM messages WHERE publish_time >= TIMESTAMP '2024-03-08')
SELECT subscriber, message_id, topic, msg_key, publish_time, hex(payload) AS payload_hex FROM received"""

REPAIR_HALF_PAIRS = f"""
WITH {RECORDS}, {_ARCHIVE},
halves AS (
    SELECT id, 'tweets_info' AS missing_topic FROM (SELECT id FROM valid_content EXCEPT SELECT id FROM valid_info)
    UNION ALL
    SELECT id, 'tweets_content' FROM (SELECT id FROM valid_info EXCEPT SELECT id FROM valid_content)),
deleted AS (
    SELECT msg_key FROM messages WHERE topic IN ('tweets_content', 'tweets_info') AND msg_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, msg_key ORDER BY publish_time DESC, message_id DESC) = 1
        AND payload IS NULL),
judged AS (
    SELECT *, CASE WHEN id::VARCHAR IN (SELECT msg_key FROM deleted) THEN 'deleted'
                   WHEN id IN (SELECT id FROM archive) THEN 'repaired' ELSE 'unknown' END AS outcome
    FROM halves),
sent AS (
    SELECT id, 'tweets_content' AS missing_topic, 'repaired' AS outcome, {SINGLE_LINE_TEXT} AS text, screen_name,
           {floor_to("tweet_date", 1000)} AS tweet_date
    FROM archive
    UNION ALL BY NAME
    SELECT id, 'tweets_info' AS missing_topic, 'repaired' AS outcome, fav_count, retweet_count, tweet_lang, country
    FROM archive)
SELECT * FROM judged LEFT JOIN sent USING (id, missing_topic, outcome)"""

MIGRATE_TOPIC_STORE = """
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY publish_time, message_id) AS position_no,
       msg_key, hex(payload) AS payload_hex, coalesce(cardinality(props), 0)::INT AS prop_count,
       (reader IS NOT NULL AND (read_until IS NULL OR read_until < publish_time))::BIGINT AS delivered,
       msg_key IS NULL OR (payload IS NOT NULL AND row_number() OVER (
           PARTITION BY topic, msg_key ORDER BY publish_time DESC, message_id DESC) = 1) AS is_current
FROM topic_messages LEFT JOIN (SELECT topic, topic AS reader, read_until FROM subscriptions) USING (topic)"""


def _repaired_field(name: str) -> str:
    """Return SQL that extracts the JSON field ``name``, falling back to the lowercase key if it is missing."""
    return f"CASE WHEN json_exists(doc, '$.{name}') THEN doc -> '$.{name}' ELSE doc -> '$.{name.lower()}' END"


_FIELDS = [name for name in (*CONTENT_RECORD.names, *INFO_RECORD.names) if name != "Id"]

# The CTE of repaired records shadows topic_messages, so the standard parsing and validation rules apply.
REDRIVE_DEAD_LETTERS = f"""
WITH letters AS (
    WITH {RECORDS},
    sound AS (
        SELECT message_id FROM valid_content WHERE msg_key = id::VARCHAR
        UNION ALL SELECT message_id FROM valid_info WHERE msg_key = id::VARCHAR)
    SELECT *, {_repaired_field("Id")} AS given_id FROM documents ANTI JOIN sound USING (message_id) WHERE payload IS NOT NULL),
retries AS (
    WITH topic_messages AS (
        SELECT message_id, topic, msg_key, props, publish_time, encode(json_object(
            'Id', CASE WHEN regexp_full_match(given_id, '"[0-9]+"')
                       THEN coalesce(try_cast(given_id ->> '$' AS BIGINT)::JSON, given_id) ELSE given_id END,
            {", ".join(f"'{name}', {_repaired_field(name)}" for name in _FIELDS)})::VARCHAR) AS payload
        FROM letters WHERE doc IS NOT NULL),
    {RECORDS}
    SELECT message_id, id, text, screen_name, tweet_date FROM valid_content
    UNION ALL BY NAME
    SELECT message_id, id, fav_count, retweet_count, tweet_lang, country FROM valid_info)
SELECT message_id, topic, CASE WHEN id IS NULL THEN 'parked' ELSE 'redriven' END AS outcome, id::VARCHAR AS msg_key,
       id, text, screen_name, tweet_date, fav_count, retweet_count, tweet_lang, country
FROM (SELECT message_id, topic FROM letters) LEFT JOIN retries USING (message_id)"""
