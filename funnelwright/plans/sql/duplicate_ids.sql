SELECT
    source_table,
    id_value,
    count(*) AS row_count,
    count(DISTINCT version) AS version_count,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM (
    SELECT
        'therapist_signups',
        therapist_id,
        [signup_date, referral_source, state, insurance_accepted, active_6m],
        loaded_at
    FROM therapist_signups
    UNION ALL
    SELECT 'directory_sessions', session_id, [therapist_id, session_date, channel, page_views], loaded_at
    FROM directory_sessions
    UNION ALL
    SELECT 'contact_requests', request_id, [therapist_id, session_id, request_date, converted], loaded_at
    FROM contact_requests
    UNION ALL
    SELECT 'marketing_spend', spend_id, [channel, spend_date, spend_usd, campaign], loaded_at FROM marketing_spend
) AS records (source_table, id_value, version, loaded_at)
GROUP BY ALL
HAVING count(id_value) > 1
