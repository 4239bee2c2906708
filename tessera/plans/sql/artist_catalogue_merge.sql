WITH entries AS (
  SELECT *, CASE WHEN coalesce(artist_lastfm, '') = '' THEN mbid END AS alone,
         list_filter(list_transform(string_split(coalesce(tags_lastfm, ''), ';'), lambda p: trim(p, ' ')), lambda p: p <> '') AS own
  FROM artists
)
SELECT first(mbid ORDER BY scrobbles_lastfm DESC NULLS LAST, mbid) AS mbid, artist_lastfm, count(*) AS n_entries,
       list_sort(list_distinct(flatten(list(own)))) AS tags,
       max(listeners_lastfm) AS listeners_lastfm, max(scrobbles_lastfm) AS scrobbles_lastfm
FROM entries GROUP BY artist_lastfm, alone
