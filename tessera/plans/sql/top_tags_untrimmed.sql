-- Top ten pieces grouped before trimming.
WITH t AS (
  SELECT unnest(list_filter(string_split(tags_lastfm, ';'), lambda x: x <> '')) AS tag_raw FROM artists
)
SELECT tag_raw, trim(tag_raw, ' ') AS tag, CAST(count(*) AS BIGINT) AS count_tag
FROM t GROUP BY tag_raw ORDER BY count_tag DESC, tag_raw LIMIT 10
