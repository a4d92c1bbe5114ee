"""DuckDB reference SQL for the mention graph, its connected components, and repost cascades."""

from postflow.queries.common_sql import POSTS, ascii_lower

MENTION_LINKS = f"""
SELECT DISTINCT source, target
FROM (SELECT {ascii_lower("author.screen_name")} AS source,
             lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS target
      FROM statuses)
WHERE source <> target"""

MENTION_GROUPS = f"""
WITH RECURSIVE links AS ({MENTION_LINKS}),
neighbours AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
named(screen_name, group_name) USING KEY (screen_name) AS (
    SELECT DISTINCT source, source FROM neighbours
    UNION ALL
    SELECT n.target, min(changed.group_name)
    FROM named changed
    JOIN neighbours n ON n.source = changed.screen_name
    JOIN recurring.named known ON known.screen_name = n.target
    WHERE changed.group_name < known.group_name
    GROUP BY n.target)
SELECT screen_name, group_name, count(*) OVER (PARTITION BY group_name) AS group_size FROM named"""

TRACE_REPOSTS = f"""
WITH RECURSIVE {POSTS},
reposts AS (
    SELECT id, regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1) AS name, text[length(name) + 7 :] AS rest
    FROM posts WHERE name <> ''),
parents AS (
    SELECT r.id, min(p.id) AS parent_id
    FROM reposts r LEFT JOIN posts p ON {ascii_lower("p.screen_name")} = {ascii_lower("r.name")} AND p.text = r.rest
    GROUP BY r.id),
steps AS (
    SELECT id, parent_id, id AS root_id, 0 AS depth FROM parents
    UNION ALL
    SELECT s.id, s.parent_id, p.parent_id, s.depth + 1
    FROM steps s JOIN parents p ON p.id = s.root_id WHERE p.parent_id IS NOT NULL),
traced AS (SELECT * FROM steps QUALIFY depth = max(depth) OVER (PARTITION BY id))
SELECT *, count(*) OVER (PARTITION BY root_id) AS cascade_reposts FROM traced"""
