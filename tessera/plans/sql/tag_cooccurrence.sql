-- Artists carrying both tags, for each pair of the ten most frequent tags.
WITH occ AS (
  SELECT unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
), top AS (SELECT tag, count(*) AS c FROM occ GROUP BY tag ORDER BY c DESC, tag LIMIT 10),
pairs AS (
  SELECT DISTINCT mbid,
         unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
), kept AS (SELECT * FROM pairs WHERE tag IN (SELECT tag FROM top))
SELECT a.tag AS tag_a, b.tag AS tag_b, CAST(count(*) AS BIGINT) AS n_artists
FROM kept a JOIN kept b ON a.mbid = b.mbid AND a.tag < b.tag
GROUP BY 1, 2
