"""DuckDB reference SQL for the streaming output tables after all input is processed."""

from postflow.queries.common_sql import (
    DELIVERIES,
    KEYWORDS,
    MATCHES_STREAM,
    RECORDS,
    floor_to,
    ascii_lower,
    matches,
)

STREAM_KEYWORD_WINDOWS = f"""
WITH {DELIVERIES}
SELECT {floor_to("created_at", 600_000_000)} AS window_start, lang, count(*) AS status_rows,
       count(*) FILTER ({MATCHES_STREAM}) AS matches
FROM deliveries WHERE received_at <= created_at + INTERVAL 1 HOUR GROUP BY 1, 2"""

STREAM_KEYWORD_SPIKES = f"""
WITH {DELIVERIES}, {KEYWORDS},
hourly AS (
    SELECT keyword, date_trunc('hour', received_at) AS hour_start, count(*) AS matches
    FROM deliveries, keywords WHERE {matches("keyword")} GROUP BY ALL)
SELECT h.keyword, h.hour_start, h.matches, coalesce(sum(p.matches), 0)::BIGINT AS previous_matches
FROM hourly h
LEFT JOIN hourly p ON p.keyword = h.keyword AND p.hour_start < h.hour_start
                  AND p.hour_start >= h.hour_start - INTERVAL 24 HOUR
WHERE h.hour_start >= (SELECT date_trunc('hour', min(received_at)) FROM deliveries) + INTERVAL 24 HOUR
GROUP BY h.keyword, h.hour_start, h.matches
HAVING h.matches >= 10 AND 8 * h.matches > previous_matches"""

# DuckDB lowercases each character independently. This differs from Unicode's default case mapping
# for the dotted capital I and for a word-final capital sigma.
_LOWER_CASED_TAG = r"""lower(regexp_replace(replace(tag, 'İ', 'i' || chr(775)),
    '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g'))"""

STREAM_TRENDING_HASHTAGS = rf"""
WITH {DELIVERIES},
uses AS (
    SELECT {floor_to("created_at", 900_000_000)} AS quarter, {ascii_lower("screen_name")} AS account,
           unnest(regexp_extract_all(text, '#([\pL\p{{Nd}}_]+)', 1)) AS tag
    FROM deliveries WHERE created_at IS NOT NULL AND screen_name IS NOT NULL),
counted AS (
    SELECT quarter - to_minutes(back) AS window_start, {_LOWER_CASED_TAG} AS hashtag,
           count(DISTINCT account) AS authors
    FROM uses, (VALUES (0), (15), (30), (45)) AS offsets(back) GROUP BY ALL)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY authors DESC, hashtag))::INT AS rank_no,
       hashtag, authors
FROM counted QUALIFY rank_no <= 5"""

STREAM_AUTHOR_SESSIONS = f"""
WITH {DELIVERIES},
marked AS (
    SELECT id, created_at, {ascii_lower("screen_name")} AS account,
           created_at > lag(created_at) OVER (PARTITION BY account ORDER BY created_at)
                        + INTERVAL 30 MINUTE AS after_pause
    FROM deliveries WHERE created_at IS NOT NULL AND screen_name IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY account ORDER BY created_at) AS session_no
    FROM marked)
SELECT account AS screen_name, min(created_at) AS first_post, max(created_at) AS last_post,
       count(DISTINCT id) AS posts
FROM numbered GROUP BY account, session_no"""

STREAM_JOIN_RECORDS = f"""
WITH {RECORDS}
SELECT c.message_id AS content_message_id, i.message_id AS info_message_id, c.id, screen_name,
       fav_count, retweet_count
FROM valid_content c
LEFT JOIN valid_info i ON i.id = c.id
                      AND abs(epoch_us(i.publish_time) - epoch_us(c.publish_time)) <= 600000000"""

STREAM_LATEST_COUNTS = f"""
WITH {RECORDS}
SELECT msg_key, fav_count, retweet_count, publish_time AS as_of
FROM info
WHERE msg_key IS NOT NULL AND (payload IS NULL OR (decode_state = 'ok' AND id IS NOT NULL))
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY publish_time DESC, message_id DESC) = 1
    AND payload IS NOT NULL"""
