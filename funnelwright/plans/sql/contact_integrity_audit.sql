WITH own_sessions AS (
    SELECT session_id, min(session_date) AS began, list(therapist_id) FILTER (therapist_id IS NOT NULL) AS visited
    FROM sessions
    GROUP BY session_id
)
SELECT *
FROM (
    SELECT
        request_id,
        therapist_id,
        contacts.session_id,
        request_date,
        unnest([
            if(contacts.session_id IS NULL, 'missing_session_id', NULL),
            if(contacts.session_id IS NOT NULL AND own_sessions.session_id IS NULL, 'unknown_session', NULL),
            if(
                therapist_id IS NOT NULL AND therapist_id NOT IN (SELECT therapist_id FROM therapists),
                'unknown_therapist',
                NULL
            ),
            if(NOT list_contains(visited, therapist_id), 'therapist_mismatch', NULL),
            if(request_date < began, 'before_session', NULL)
        ]) AS problem
    FROM contacts
    LEFT JOIN own_sessions ON own_sessions.session_id = contacts.session_id
)
WHERE problem IS NOT NULL
