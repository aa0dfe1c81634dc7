SELECT
    therapist_id, signup_date, channel, state, insurance_accepted, active_6m,
    visits AS sessions, page_views, requests AS contacts, bookings,
    first_session_date, last_session_date, first_booking_date,
    bookings / nullif(visits, 0) AS full_funnel_rate
FROM
    therapists,
    LATERAL (
        SELECT
            count(*) AS visits,
            coalesce(sum(page_views), 0)::BIGINT AS page_views,
            min(session_date) AS first_session_date,
            max(session_date) AS last_session_date
        FROM sessions
        WHERE sessions.therapist_id = therapists.therapist_id
    ),
    LATERAL (
        SELECT
            count(*) AS requests,
            count(*) FILTER (converted) AS bookings,
            min(request_date) FILTER (converted) AS first_booking_date
        FROM contacts
        WHERE contacts.therapist_id = therapists.therapist_id
    )
