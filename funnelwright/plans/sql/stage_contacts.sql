SELECT request_id, therapist_id, session_id, request_date, converted FROM contacts
