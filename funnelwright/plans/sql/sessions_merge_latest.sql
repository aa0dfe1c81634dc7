SELECT session_id, therapist_id, session_date, channel, page_views, loaded_at, first_loaded_at FROM current_sessions
