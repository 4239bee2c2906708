-- For every tag, the artists holding its highest play count, ties kept.
WITH pairs AS (
  SELECT DISTINCT mbid, artist_lastfm, scrobbles_lastfm,
         unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
), scored AS (SELECT * FROM pairs WHERE scrobbles_lastfm IS NOT NULL),
mx AS (SELECT tag, max(scrobbles_lastfm) AS m FROM scored GROUP BY tag)
SELECT s.tag, s.mbid, s.artist_lastfm, s.scrobbles_lastfm
FROM scored s JOIN mx ON s.tag = mx.tag AND s.scrobbles_lastfm = mx.m
