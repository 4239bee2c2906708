-- Ten country values with the most listeners in total; NULL country counts as ''.
SELECT coalesce(country_lastfm, '') AS country_lastfm, CAST(sum(listeners_lastfm) AS BIGINT) AS total_listeners
FROM artists GROUP BY 1 ORDER BY total_listeners DESC NULLS LAST, country_lastfm LIMIT 10
