-- Most frequent tag for every country value, ties by tag.
WITH t AS (
  SELECT coalesce(country_lastfm, '') AS country_lastfm,
         unnest(list_filter(list_transform(string_split(tags_lastfm, ';'), lambda x: trim(x, ' ')), lambda x: x <> '')) AS tag
  FROM artists
), c AS (SELECT country_lastfm, tag, count(*) AS count_tag FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_lastfm ORDER BY count_tag DESC, tag) AS rn FROM c)
SELECT country_lastfm, tag, CAST(count_tag AS BIGINT) AS count_tag FROM r WHERE rn = 1
