-- One row per kept tag occurrence with its 1-based position.
WITH l AS (
  SELECT mbid, artist_lastfm, scrobbles_lastfm,
         list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '') AS tl
  FROM artists
)
SELECT mbid, CAST(generate_subscripts(tl, 1) AS INTEGER) AS pos, unnest(tl) AS tag, artist_lastfm, scrobbles_lastfm
FROM l
