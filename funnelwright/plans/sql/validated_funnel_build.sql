WITH valid_sessions AS (
    SELECT *
    FROM current_sessions
    WHERE session_date IS NOT NULL AND channel IN (FROM accepted) AND therapist_id IN (SELECT therapist_id FROM signups)
),
current_contacts AS (
    SELECT *
    FROM contacts
    WHERE request_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY request_id
        ORDER BY loaded_at DESC, raw.therapist_id DESC, raw.session_id DESC, raw.request_date DESC, raw.converted DESC
    )
),
weeks AS (
    SELECT channel, date_trunc('week', session_date)::DATE AS session_week, count(*) AS total_sessions
    FROM valid_sessions
    GROUP BY ALL
)
SELECT
    *,
    round(contact_requests / total_sessions, 4) AS session_to_contact_rate,
    round(booked_sessions / nullif(contact_requests, 0), 4) AS contact_to_booked_rate,
    round(booked_sessions / total_sessions, 4) AS full_funnel_rate
FROM weeks, LATERAL (
    SELECT count(*) AS contact_requests, count(*) FILTER (converted) AS booked_sessions
    FROM current_contacts
    JOIN valid_sessions USING (session_id)
    WHERE valid_sessions.channel = weeks.channel AND date_trunc('week', request_date) = session_week
)
