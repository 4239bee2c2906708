-- Artist records with NULL strings read as empty text.
SELECT mbid, coalesce(artist_mb, '') AS artist_mb, coalesce(artist_lastfm, '') AS artist_lastfm,
       coalesce(country_mb, '') AS country_mb, coalesce(country_lastfm, '') AS country_lastfm,
       coalesce(tags_mb, '') AS tags_mb, coalesce(tags_lastfm, '') AS tags_lastfm,
       listeners_lastfm, scrobbles_lastfm, ambiguous_artist
FROM artists
