-- All artists in play-count order with a gap-free position.
SELECT CAST(row_number() OVER (ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid) AS BIGINT) AS pos,
       mbid, artist_lastfm, scrobbles_lastfm
FROM artists
