SELECT session_id, therapist_id, session_date, channel, page_views
FROM sessions
GROUP BY session_id, therapist_id, session_date, channel, page_views, raw.session_date, raw.page_views
