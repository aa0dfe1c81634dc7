SELECT
    channel,
    monday::DATE AS session_week,
    count(*) FILTER (loaded_at < monday + INTERVAL 21 DAY) AS sessions,
    coalesce(sum(page_views) FILTER (loaded_at < monday + INTERVAL 21 DAY), 0)::BIGINT AS page_views,
    count(*) FILTER (loaded_at >= monday + INTERVAL 21 DAY) AS late_sessions
FROM (SELECT *, date_trunc('week', session_date) AS monday FROM sessions WHERE session_date IS NOT NULL)
GROUP BY ALL
