"""DuckDB SQL fragments shared by the reference queries. Timestamps are timezone-naive UTC."""

from __future__ import annotations

_UTF8_CONTINUATION = "[89AB]."

# Hex patterns for a well-formed UTF-8 character and for a truncated multibyte sequence.
_UTF8_CHARACTER = (
    f"[0-7].|C[2-9A-F]{_UTF8_CONTINUATION}|D.{_UTF8_CONTINUATION}|(?:E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION}|ED[89].){_UTF8_CONTINUATION}"
    f"|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.){_UTF8_CONTINUATION}{_UTF8_CONTINUATION}"
)
_UTF8_TRUNCATED = f"E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION}|ED[89].|(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION}|F48.)(?:{_UTF8_CONTINUATION})?"

PAYLOAD_TEXT = f"""coalesce(try(decode(payload)), array_to_string(list_transform(
    regexp_extract_all(hex(payload), '(?:{_UTF8_CHARACTER})+|{_UTF8_TRUNCATED}|..'),
    lambda piece: coalesce(try(decode(unhex(piece))), chr(65533))), ''))"""

SINGLE_LINE_TEXT = "replace(text, chr(10), ' ')"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def floor_to(timestamp: str, micros: int) -> str:
    """Return SQL that rounds ``timestamp`` down to a multiple of ``micros``."""
    epoch_micros = f"epoch_us({timestamp})"
    return f"make_timestamp({epoch_micros} - ({epoch_micros} % {micros} + {micros}) % {micros})"


def to_epoch_millis(timestamp: str) -> str:
    return f"(epoch_us({floor_to(timestamp, 1000)}) // 1000)"


def matches(keyword: str, text: str = "text") -> str:
    """Return the reference keyword predicate: true if any space-separated token contains the keyword."""
    tokens = f"if({text} = '', [''], list_filter(string_split({text}, ' '), lambda t: t <> ''))"
    return f"coalesce(len(list_filter({tokens}, lambda t: contains(t, {keyword}))) > 0, false)"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def json_object_or_null(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_integer(path: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast(json_extract_string(doc, '$.{path}') AS {sql_type}) END"


def json_string(path: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN json_extract_string(doc, '$.{path}') END"


def json_is_null(path: str) -> str:
    return f"coalesce(json_type(doc, '$.{path}'), 'NULL') = 'NULL'"


def all_fields_parsed(**column_by_path: str) -> str:
    """Return a predicate checking that every JSON field is either null or was parsed into its column."""
    return " AND ".join(
        f"({json_is_null(path)} OR {column} IS NOT NULL)"
        for path, column in column_by_path.items()
    )


MATCHES_STREAM = matches("'stream'")

DELIVERIES = f"""deliveries AS (
    SELECT id, text, {to_utc("created_at")} AS created_at, favorite_count, retweet_count, lang,
           author.screen_name AS screen_name, place.country AS country,
           author IS NOT NULL AS has_author, place IS NOT NULL AS has_place,
           {to_utc("received_at")} AS received_at
    FROM statuses)"""

MATCHING = (
    f"{DELIVERIES}, matching AS (SELECT * FROM deliveries WHERE {MATCHES_STREAM})"
)

POSTS = f"""{DELIVERIES}, posts AS (
    SELECT * FROM deliveries QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"""

MESSAGES = f"""messages AS (
    SELECT message_id, topic, msg_key, payload, props, {to_utc("publish_time")} AS publish_time
    FROM topic_messages)"""

_DECODE_STATE = """CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
                        WHEN doc IS NOT NULL AND {fits} THEN 'ok' ELSE 'corrupt' END"""

RECORDS = f"""{MESSAGES},
texts AS (SELECT *, {PAYLOAD_TEXT} AS body FROM messages WHERE topic IN ('tweets_content', 'tweets_info')),
documents AS (SELECT *, {json_object_or_null("body")} AS doc FROM texts),
content_fields AS (
    SELECT *, {json_integer("Id")} AS id, {json_string("text")} AS text,
           {json_string("userScreenName")} AS screen_name,
           CASE WHEN {json_integer("tweetDate")} BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms({json_integer("tweetDate")}) END AS tweet_date
    FROM documents WHERE topic = 'tweets_content'),
info_fields AS (
    SELECT *, {json_integer("Id")} AS id, {json_integer("favCount", "INT")} AS fav_count,
           {json_integer("retweetCount", "INT")} AS retweet_count,
           {json_string("tweetLang")} AS tweet_lang, {json_string("country")} AS country
    FROM documents WHERE topic = 'tweets_info'),
content AS (
    SELECT *, {_DECODE_STATE.format(fits=all_fields_parsed(
        Id="id", text="text", userScreenName="screen_name", tweetDate="tweet_date"))} AS decode_state
    FROM content_fields),
info AS (
    SELECT *, {_DECODE_STATE.format(fits=all_fields_parsed(
        Id="id", favCount="fav_count", retweetCount="retweet_count", tweetLang="tweet_lang",
        country="country"))} AS decode_state
    FROM info_fields),
valid_content AS (SELECT * FROM content WHERE decode_state = 'ok' AND id IS NOT NULL),
valid_info AS (SELECT * FROM info WHERE decode_state = 'ok' AND id IS NOT NULL)"""

_IS_LATEST = "row_number() OVER (PARTITION BY id ORDER BY publish_time DESC, message_id DESC) = 1"

LATEST_RECORDS = f"""{RECORDS},
last_content AS (SELECT * FROM valid_content QUALIFY {_IS_LATEST}),
last_info AS (SELECT * FROM valid_info QUALIFY {_IS_LATEST})"""

FEED_DOCUMENTS = f"""feed_documents AS (
    SELECT *, {json_object_or_null("raw_line")} AS doc FROM feed_lines)"""

FEED = rf"""{FEED_DOCUMENTS},
feed_fields AS (
    SELECT *, {json_integer("id")} AS id, {json_string("text")} AS text,
           CASE WHEN regexp_full_match({json_string("created_at")},
                                       '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN {to_utc(f"try_cast({json_string('created_at')} AS TIMESTAMPTZ)")} END AS created_at,
           {json_integer("favorite_count", "INT")} AS favorite_count,
           {json_integer("retweet_count", "INT")} AS retweet_count,
           {json_string("lang")} AS lang,
           {json_string("user.screen_name")} AS screen_name,
           {json_string("place.country")} AS country,
           CASE WHEN json_type(doc, '$.user') = 'OBJECT' THEN true END AS user_object,
           CASE WHEN json_type(doc, '$.place') = 'OBJECT' THEN true END AS place_object
    FROM feed_documents),
feed AS (
    SELECT *, CASE WHEN regexp_full_match(raw_line, '[ \t\r\n]*') THEN 'blank'
                   WHEN id IS NOT NULL AND {all_fields_parsed(
                       text="text", created_at="created_at", favorite_count="favorite_count",
                       retweet_count="retweet_count", lang="lang", user="user_object",
                       place="place_object",
                       **{"user.screen_name": "screen_name", "place.country": "country"})} THEN 'status'
                   WHEN NOT ({json_is_null("delete")} AND {json_is_null("limit")}) THEN 'notice'
                   ELSE 'bad' END AS kind
    FROM feed_fields)"""

KEYWORDS = "keywords AS (SELECT DISTINCT keyword FROM keyword_routes)"

EXPORTED_LINES = f"string_split(coalesce({PAYLOAD_TEXT}, ''), chr(10))"
