"""DuckDB reference queries that give the expected results of the exact reports."""

from postflow.queries.common_sql import (
    DELIVERIES,
    FEED,
    KEYWORDS,
    MATCHES_STREAM,
    MESSAGES,
    SINGLE_LINE_TEXT,
    POSTS,
    RECORDS,
    floor_to,
    ascii_lower,
    json_integer,
    matches,
    to_epoch_millis,
    to_utc,
)

TOPIC_THROUGHPUT = f"""
WITH {MESSAGES},
sized AS (
    SELECT *, coalesce(octet_length(payload), 0) AS bytes,
           count(*) OVER (PARTITION BY topic, {floor_to("publish_time", 20_000_000)}) AS batch_size
    FROM messages)
SELECT topic, date_trunc('hour', publish_time) AS hour_start, count(*) AS messages,
       count(msg_key) AS keyed_messages, count(DISTINCT msg_key) AS distinct_keys,
       sum(bytes)::BIGINT AS payload_bytes, max(bytes) AS max_payload_bytes,
       max(batch_size) AS busiest_batch
FROM sized GROUP BY ALL"""

SUBSCRIPTION_BACKLOG = f"""
WITH {MESSAGES},
paired AS (
    SELECT s.topic, message_id, publish_time, payload,
           message_id IS NOT NULL AND (read_until IS NULL OR publish_time > {to_utc("read_until")}) AS unread
    FROM subscriptions s LEFT JOIN messages m ON m.topic = s.topic)
SELECT topic || '-subscription' AS subscription_name, count(message_id) AS total_messages,
       count(*) FILTER (unread) AS unread_messages,
       coalesce(sum(octet_length(payload)) FILTER (unread), 0)::BIGINT AS unread_bytes,
       first(message_id ORDER BY publish_time, message_id) FILTER (unread) AS next_message_id,
       min(publish_time) FILTER (unread) AS next_publish_time
FROM paired GROUP BY topic"""

PRODUCER_RETRIES = f"""
WITH {MESSAGES},
sent AS (
    SELECT topic, publish_time, props['producer'] AS producer,
           CASE WHEN regexp_full_match(props['attempt'], '[0-9]+')
                THEN try_cast(props['attempt'] AS BIGINT) END AS attempt
    FROM messages)
SELECT topic, producer, count(*) AS messages, count(*) FILTER (attempt > 1) AS retried,
       retried / count(*) AS retry_share, max(attempt) AS most_attempts,
       max(publish_time) FILTER (attempt > 1) AS last_retry
FROM sent GROUP BY topic, producer"""

FEED_HOURLY_HEALTH = f"""
WITH {FEED}
SELECT {floor_to("landed_at", 3_600_000_000)} AS hour_start, count(DISTINCT file_name) AS files,
       count(*) FILTER (kind = 'status') AS statuses, count(*) FILTER (kind = 'notice') AS notices,
       count(*) FILTER (kind = 'blank') AS keep_alives, count(*) FILTER (kind = 'bad') AS bad_lines,
       max({json_integer("limit.track")}) FILTER (kind = 'notice') AS most_withheld,
       max({to_epoch_millis("landed_at")} - {to_epoch_millis("created_at")}) FILTER (kind = 'status') AS worst_delay_ms
FROM feed GROUP BY 1"""

TEXT_PAYLOAD_AUDIT = """
WITH split AS (
    SELECT topic, payload, coalesce(regexp_extract_all(hex(payload), '..'), []) AS bytes
    FROM topic_messages WHERE topic NOT IN ('tweets_content', 'tweets_info'))
SELECT topic, count(*) AS messages, count(*) FILTER (payload IS NULL) AS null_payloads,
       count(*) FILTER (octet_length(payload) = 0) AS empty_payloads,
       count(*) FILTER (payload IS NOT NULL AND try(decode(payload)) IS NULL) AS ill_formed,
       count(*) FILTER (list_contains(bytes, '0A')) AS with_lf,
       count(*) FILTER (list_contains(bytes, '0D')) AS with_cr,
       sum(1 + len(list_filter(bytes, lambda b: b = '0A')))::BIGINT AS export_lines
FROM split GROUP BY topic"""

TOPIC_SILENCES = f"""
WITH {MESSAGES},
neighbours AS (
    SELECT topic, lag(publish_time) OVER (PARTITION BY topic ORDER BY publish_time) AS silent_from,
           publish_time AS silent_until
    FROM (SELECT DISTINCT topic, publish_time FROM messages))
SELECT topic, silent_from, silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds,
       (SELECT count(*) FROM messages m WHERE m.topic = n.topic AND m.publish_time >= silent_until
        AND m.publish_time < silent_until + INTERVAL 5 MINUTE) AS catch_up_messages
FROM neighbours n WHERE silent_until > silent_from + INTERVAL 10 MINUTE"""

RECONCILE_RECORD_TOPICS = f"""
WITH {MESSAGES}
SELECT msg_key, count(*) FILTER (topic = 'tweets_content') AS content_messages,
       count(*) FILTER (topic = 'tweets_info') AS info_messages,
       count(*) - count(DISTINCT (topic, payload)) AS resends,
       CASE WHEN info_messages = 0 THEN 'content_only'
            WHEN content_messages = 0 THEN 'info_only' ELSE 'paired' END AS pair_state,
       min({to_epoch_millis("publish_time")}) FILTER (topic = 'tweets_info')
           - min({to_epoch_millis("publish_time")}) FILTER (topic = 'tweets_content') AS info_delay_ms
FROM messages
WHERE topic IN ('tweets_content', 'tweets_info') AND msg_key IS NOT NULL AND payload IS NOT NULL
GROUP BY msg_key"""

PAYLOAD_FIELD_DRIFT = f"""
WITH {RECORDS},
fields AS (
    SELECT topic, publish_time, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM documents WHERE doc IS NOT NULL)
SELECT topic, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS messages, min(publish_time) AS first_seen, max(publish_time) AS last_seen,
       list_contains(if(topic = 'tweets_content', ['Id', 'text', 'userScreenName', 'tweetDate'],
                        ['Id', 'favCount', 'retweetCount', 'tweetLang', 'country']), field_name) AS declared
FROM fields GROUP BY ALL"""

COUNT_HISTORY = f"""
WITH {RECORDS},
openings AS (
    SELECT * FROM valid_info
    WINDOW post AS (PARTITION BY id ORDER BY publish_time, message_id)
    QUALIFY row_number() OVER post = 1
         OR fav_count IS DISTINCT FROM lag(fav_count) OVER post
         OR retweet_count IS DISTINCT FROM lag(retweet_count) OVER post)
SELECT id, (row_number() OVER post)::INT AS version_no, fav_count, retweet_count,
       publish_time AS valid_from, lead(publish_time) OVER post AS valid_to
FROM openings WINDOW post AS (PARTITION BY id ORDER BY publish_time, message_id)"""

MATCHING_TOKENS = """
SELECT token, count(*) AS status_rows, count(DISTINCT id) AS posts
FROM (SELECT id, unnest(list_distinct(string_split(text, ' '))) AS token FROM statuses)
WHERE contains(token, 'stream') GROUP BY token"""

KEYWORD_DAILY_YIELD = f"""
WITH {DELIVERIES},
tested AS (
    SELECT route_id, received_at::DATE AS utc_day, text, {matches("keyword")} AS hit
    FROM deliveries, keyword_routes)
SELECT route_id, utc_day, count(*) FILTER (hit) AS matches,
       coalesce(sum(octet_length(encode(text))) FILTER (hit), 0)::BIGINT AS payload_bytes,
       matches / count(*) AS match_share
FROM tested GROUP BY route_id, utc_day"""

KEYWORD_OVERLAP = f"""
WITH {POSTS}, {KEYWORDS},
hits AS (
    SELECT id, keyword, count(*) OVER (PARTITION BY keyword) AS total
    FROM posts, keywords WHERE {matches("keyword")})
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, a.total AS posts_a, b.total AS posts_b,
       count(*) AS posts_both, count(*) / (a.total + b.total - count(*)) AS overlap
FROM hits a JOIN hits b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.total, b.total"""

SUGGEST_KEYWORDS = f"""
WITH {POSTS},
held AS (
    SELECT {MATCHES_STREAM} AS hit, unnest(list_distinct(string_split({SINGLE_LINE_TEXT}, ' '))) AS token FROM posts),
tallies AS (
    SELECT token, count(*) FILTER (hit) AS matching_posts, count(*) AS all_posts,
           matching_posts / all_posts AS match_rate
    FROM held WHERE token <> '' AND NOT contains(token, 'stream') GROUP BY token)
SELECT token, (row_number() OVER (ORDER BY match_rate DESC, matching_posts DESC, token))::INT AS rank_no,
       matching_posts, all_posts, match_rate
FROM tallies
WHERE matching_posts >= 1 AND 200 * matching_posts >= (SELECT count(*) FROM posts WHERE {MATCHES_STREAM})
QUALIFY rank_no <= 50"""

STATUS_FIELD_PROFILE = f"""
WITH {DELIVERIES}
SELECT received_at::DATE AS utc_day, count(*) AS status_rows, count(DISTINCT id) AS posts,
       count(DISTINCT (id, received_at)) AS deliveries,
       count(*) FILTER (text IS NULL) AS null_text,
       count(*) FILTER (created_at IS NULL) AS null_created_at,
       count(*) FILTER (screen_name IS NULL) AS no_screen_name,
       count(*) FILTER (NOT has_place) AS null_place,
       count(*) FILTER (coalesce(country, '') = '') AS no_country,
       count(*) FILTER (coalesce(favorite_count, -1) < 0 OR coalesce(retweet_count, -1) < 0) AS bad_counts,
       count(*) FILTER (contains(text, chr(10))) AS multi_line,
       max(length(text))::INT AS max_text_chars
FROM deliveries GROUP BY ALL"""

ENGAGEMENT_ROLLUP = f"""
WITH {POSTS}
SELECT ['country', 'lang', NULL, 'total'][grouping(lang, country) + 1] AS grain, lang, country,
       count(*) AS posts, count(DISTINCT screen_name) AS authors,
       coalesce(sum(favorite_count), 0)::BIGINT AS favorites,
       coalesce(sum(retweet_count), 0)::BIGINT AS retweets
FROM posts WHERE {MATCHES_STREAM} GROUP BY ROLLUP (lang, country)"""

TOP_POSTS = f"""
WITH {POSTS},
scored AS (
    SELECT *, created_at::DATE AS utc_day,
           coalesce(favorite_count, 0)::BIGINT + coalesce(retweet_count, 0) AS engagement
    FROM posts WHERE created_at IS NOT NULL AND lang IS NOT NULL AND {MATCHES_STREAM})
SELECT utc_day, lang,
       (row_number() OVER (PARTITION BY utc_day, lang ORDER BY engagement DESC, id))::INT AS rank_no,
       id, screen_name, {SINGLE_LINE_TEXT} AS text, engagement
FROM scored QUALIFY rank_no <= 10"""

AUTHOR_SUMMARY = f"""
WITH {POSTS},
named AS (
    SELECT *, {ascii_lower("screen_name")} AS account, count(*) OVER (PARTITION BY account, lang) AS lang_posts
    FROM posts WHERE screen_name IS NOT NULL)
SELECT account AS screen_name, count(*) AS posts, count(*) FILTER ({MATCHES_STREAM}) AS matching_posts,
       count(DISTINCT text) AS distinct_texts, min(created_at) AS first_post, max(created_at) AS last_post,
       first(lang ORDER BY lang_posts DESC, lang) FILTER (lang IS NOT NULL) AS main_lang
FROM named GROUP BY account"""

# Exact values used to validate the approximate reports.

EXACT_KEYWORD_REACH = f"""
WITH {DELIVERIES}, {KEYWORDS},
hits AS (
    SELECT keyword, {ascii_lower("screen_name")} AS account,
           unnest([strftime(received_at, '%Y-%m-%d'), 'all']) AS period
    FROM deliveries, keywords WHERE {matches("keyword")})
SELECT keyword, period, count(*) AS matches, count(DISTINCT account) AS authors FROM hits GROUP BY ALL"""

EXACT_PUBLISH_LAGS = f"""
WITH {RECORDS},
lags AS (
    SELECT publish_time::DATE AS utc_day, {to_epoch_millis("publish_time")} - {to_epoch_millis("tweet_date")} AS lag_ms
    FROM valid_content WHERE tweet_date IS NOT NULL)
SELECT utc_day, list(lag_ms ORDER BY lag_ms) AS lags FROM lags GROUP BY utc_day"""

EXACT_TOKEN_SHARES = """
SELECT token, count(*) AS status_rows, (SELECT count(text) FROM statuses) AS texts
FROM (SELECT unnest(list_distinct(string_split(text, ' '))) AS token FROM statuses)
WHERE token <> '' GROUP BY token"""
