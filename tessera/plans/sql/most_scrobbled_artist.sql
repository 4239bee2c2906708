-- The most played artist, ties to the smallest mbid.
SELECT mbid, artist_mb, scrobbles_lastfm FROM artists
WHERE scrobbles_lastfm IS NOT NULL ORDER BY scrobbles_lastfm DESC, mbid LIMIT 1
