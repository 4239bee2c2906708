-- Highest play count per tag.
WITH t AS (
  SELECT scrobbles_lastfm,
         unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
)
SELECT tag, max(scrobbles_lastfm) AS max_scrobbles FROM t GROUP BY tag
