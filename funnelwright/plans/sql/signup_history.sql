WITH states AS (
    SELECT
        *,
        if(
            is_deleted,
            'deleted',
            to_json((signup_date, referral_source, state, insurance_accepted, active_6m))::VARCHAR
        ) AS content
    FROM (FROM therapists UNION ALL BY NAME FROM changes)
    QUALIFY 1 = row_number() OVER (PARTITION BY therapist_id, changed_at ORDER BY change_id DESC)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY therapist_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM (
        FROM states
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY therapist_id ORDER BY changed_at NULLS FIRST)
    )
)
SELECT
    therapist_id,
    row_number() OVER (PARTITION BY therapist_id ORDER BY changed_at NULLS FIRST)::INTEGER AS version_no,
    signup_date, referral_source, state, insurance_accepted, active_6m,
    changed_at AS valid_from,
    valid_to,
    valid_to IS NULL AS is_current
FROM periods
WHERE is_deleted IS NOT TRUE
