SELECT * EXCLUDE (reads_as_null)
FROM (
    SELECT 'therapist_signups', therapist_id, 'signup_date', 'date', raw.signup_date, signup_date IS NULL FROM signups
    UNION ALL
    SELECT
        'therapist_signups',
        therapist_id,
        'insurance_accepted',
        'flag',
        raw.insurance_accepted,
        insurance_accepted IS NULL
    FROM signups
    UNION ALL
    SELECT 'therapist_signups', therapist_id, 'active_6m', 'flag', raw.active_6m, active_6m IS NULL FROM signups
    UNION ALL
    SELECT 'directory_sessions', session_id, 'session_date', 'date', raw.session_date, session_date IS NULL
    FROM sessions
    UNION ALL
    SELECT 'directory_sessions', session_id, 'page_views', 'count', raw.page_views, page_views IS NULL FROM sessions
    UNION ALL
    SELECT 'contact_requests', request_id, 'request_date', 'date', raw.request_date, request_date IS NULL FROM contacts
    UNION ALL
    SELECT 'contact_requests', request_id, 'converted', 'flag', raw.converted, converted IS NULL FROM contacts
    UNION ALL
    SELECT 'marketing_spend', spend_id, 'spend_date', 'date', raw.spend_date, spend_date IS NULL FROM spend
    UNION ALL
    SELECT 'marketing_spend', spend_id, 'spend_usd', 'amount', raw.spend_usd, spend_usd IS NULL FROM spend
) AS typed_values (source_table, record_id, column_name, expected_type, raw_value, reads_as_null)
WHERE reads_as_null AND raw_value IS NOT NULL
