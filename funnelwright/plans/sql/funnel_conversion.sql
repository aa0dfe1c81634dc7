WITH weeks AS (
    SELECT channel, date_trunc('week', session_date)::DATE AS session_week, count(*) AS total_sessions
    FROM sessions
    GROUP BY ALL
)
SELECT
    *,
    round(contact_requests / total_sessions, 4) AS session_to_contact_rate,
    round(booked_sessions / nullif(contact_requests, 0), 4) AS contact_to_booked_rate,
    round(booked_sessions / total_sessions, 4) AS full_funnel_rate
FROM weeks, LATERAL (
    SELECT count(*) AS contact_requests, count(*) FILTER (converted) AS booked_sessions
    FROM contacts
    JOIN sessions USING (session_id)
    WHERE sessions.channel = weeks.channel AND date_trunc('week', request_date) = session_week
)
