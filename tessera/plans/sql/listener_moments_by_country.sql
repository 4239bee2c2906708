-- Count, mean and population variance of listeners per country value.
SELECT coalesce(country_lastfm, '') AS country_lastfm, CAST(count(listeners_lastfm) AS BIGINT) AS n,
       avg(listeners_lastfm::DOUBLE) AS mean, var_pop(listeners_lastfm::DOUBLE) AS var_pop
FROM artists GROUP BY 1
