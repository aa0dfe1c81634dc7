WITH weeks AS (
    SELECT
        channel,
        date_trunc('week', session_date)::DATE AS session_week,
        count(*) AS total_sessions,
        max(loaded_at) AS last_session_load
    FROM sessions
    GROUP BY ALL
)
SELECT
    * EXCLUDE (last_session_load, last_pair_load),
    round(contact_requests / total_sessions, 4) AS session_to_contact_rate,
    round(booked_sessions / nullif(contact_requests, 0), 4) AS contact_to_booked_rate,
    round(booked_sessions / total_sessions, 4) AS full_funnel_rate,
    CASE
        WHEN greatest(last_session_load, last_pair_load) < '2025-11-01' THEN 1
        WHEN greatest(last_session_load, last_pair_load) < '2026-01-01' THEN 2
        ELSE 3
    END AS last_delivery
FROM weeks, LATERAL (
    SELECT
        count(*) AS contact_requests,
        count(*) FILTER (converted) AS booked_sessions,
        max(greatest(contacts.loaded_at, sessions.loaded_at)) AS last_pair_load
    FROM contacts
    JOIN sessions USING (session_id)
    WHERE sessions.channel = weeks.channel AND date_trunc('week', request_date) = session_week
)
