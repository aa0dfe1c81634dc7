SELECT
    session_id, sessions.therapist_id, session_date, channel, page_views,
    request_id, request_date, converted,
    request_id IS NOT NULL AS has_contact_request
FROM sessions
LEFT JOIN contacts USING (session_id)
