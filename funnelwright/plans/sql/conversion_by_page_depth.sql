SELECT *, contacted_sessions / sessions AS contact_rate, converted_sessions / sessions AS booking_rate
FROM (
    SELECT
        channel,
        if(page_views IS NULL, NULL, least(greatest(page_views, 0), 10)) AS page_depth,
        count(*) AS sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM contacts)) AS contacted_sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM contacts WHERE converted)) AS converted_sessions
    FROM sessions
    GROUP BY channel, page_depth
)
