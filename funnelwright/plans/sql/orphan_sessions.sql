SELECT * EXCLUDE (loaded_at)
FROM directory_sessions
ANTI JOIN therapist_signups USING (therapist_id)
WHERE therapist_id IS NOT NULL
