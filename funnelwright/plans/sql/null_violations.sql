SELECT source_table, column_name, record_id, loaded_at
FROM (
    SELECT
        'therapist_signups', unnest(['therapist_id', 'referral_source', 'insurance_accepted']),
        unnest([therapist_id, referral_source, insurance_accepted]), therapist_id, loaded_at
    FROM therapist_signups
    UNION ALL
    SELECT
        'directory_sessions',
        unnest(['session_id', 'therapist_id']),
        unnest([session_id, therapist_id]),
        session_id,
        loaded_at
    FROM directory_sessions
    UNION ALL
    SELECT 'contact_requests', 'request_id', request_id, request_id, loaded_at FROM contact_requests
    UNION ALL
    SELECT 'marketing_spend', unnest(['spend_id', 'spend_usd']), unnest([spend_id, spend_usd]), spend_id, loaded_at
    FROM marketing_spend
) AS tested (source_table, column_name, raw_value, record_id, loaded_at)
WHERE raw_value IS NULL
