SELECT session_id, therapist_id, session_date, channel, page_views FROM sessions
