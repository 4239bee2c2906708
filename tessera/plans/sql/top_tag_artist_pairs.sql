-- Distinct (artist, tag) pairs restricted to the ten most frequent tags.
WITH occ AS (
  SELECT unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
), top AS (SELECT tag, count(*) AS c FROM occ GROUP BY tag ORDER BY c DESC, tag LIMIT 10),
pairs AS (
  SELECT DISTINCT mbid, artist_lastfm, scrobbles_lastfm,
         unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
)
SELECT mbid, tag, artist_lastfm, scrobbles_lastfm FROM pairs WHERE tag IN (SELECT tag FROM top)
