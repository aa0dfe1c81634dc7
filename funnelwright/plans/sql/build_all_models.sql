SELECT
    'stg_signups' AS model,
    'staging' AS layer,
    'view' AS materialization,
    count(*) AS row_count,
    count(*) AS control_total
FROM signups
UNION ALL
SELECT 'stg_sessions', 'staging', 'view', count(*), count(*) FROM sessions
UNION ALL
SELECT 'stg_contacts', 'staging', 'view', count(*), count(*) FROM contacts
UNION ALL
SELECT 'stg_spend', 'staging', 'view', count(*), count(*) FROM spend
UNION ALL
SELECT
    'mart_cac_by_channel', 'marts', 'table',
    count(DISTINCT (channel, date_trunc('week', signup_date))),
    count(*) FILTER (insurance_accepted)
FROM signups
UNION ALL
SELECT
    'mart_therapist_growth', 'marts', 'table',
    count(DISTINCT (channel, date_trunc('month', signup_date))),
    count(*) FILTER (active_6m)
FROM signups
UNION ALL
SELECT
    'mart_funnel_conversion', 'marts', 'table',
    count(DISTINCT (channel, date_trunc('week', session_date))),
    (
        SELECT count(*)
        FROM contacts
        JOIN sessions AS origin USING (session_id)
        SEMI JOIN sessions AS other
            ON other.channel = origin.channel
                AND date_trunc('week', other.session_date) = date_trunc('week', request_date)
    )
FROM sessions
