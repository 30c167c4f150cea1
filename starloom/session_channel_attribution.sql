SELECT first_channel, session_channel, count(*) AS sessions, CAST(sum(conversions) AS BIGINT) AS conversions, sum(revenue) AS revenue
FROM {{session_traffic}} t
GROUP BY 1, 2
