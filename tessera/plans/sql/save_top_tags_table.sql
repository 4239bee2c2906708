-- The ten most frequent trimmed tags, ties by tag.
WITH t AS (
  SELECT unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
)
SELECT tag, CAST(count(*) AS BIGINT) AS count_tag
FROM t GROUP BY tag ORDER BY count_tag DESC, tag LIMIT 10
