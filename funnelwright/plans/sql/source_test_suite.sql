SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    VALUES
        ('therapist_signups', 'therapist_id', 'unique',
            (
                SELECT count(*)
                FROM (SELECT 1 FROM therapist_signups GROUP BY therapist_id HAVING count(therapist_id) > 1)
            )),
        ('directory_sessions', 'session_id', 'unique',
            (SELECT count(*) FROM (SELECT 1 FROM directory_sessions GROUP BY session_id HAVING count(session_id) > 1))),
        ('contact_requests', 'request_id', 'unique',
            (SELECT count(*) FROM (SELECT 1 FROM contact_requests GROUP BY request_id HAVING count(request_id) > 1))),
        ('marketing_spend', 'spend_id', 'unique',
            (SELECT count(*) FROM (SELECT 1 FROM marketing_spend GROUP BY spend_id HAVING count(spend_id) > 1))),
        ('therapist_signups', 'therapist_id', 'not_null',
            (SELECT count(*) FROM therapist_signups WHERE therapist_id IS NULL)),
        ('therapist_signups', 'referral_source', 'not_null',
            (SELECT count(*) FROM therapist_signups WHERE referral_source IS NULL)),
        ('therapist_signups', 'insurance_accepted', 'not_null',
            (SELECT count(*) FROM therapist_signups WHERE insurance_accepted IS NULL)),
        ('directory_sessions', 'session_id', 'not_null',
            (SELECT count(*) FROM directory_sessions WHERE session_id IS NULL)),
        ('directory_sessions', 'therapist_id', 'not_null',
            (SELECT count(*) FROM directory_sessions WHERE therapist_id IS NULL)),
        ('contact_requests', 'request_id', 'not_null',
            (SELECT count(*) FROM contact_requests WHERE request_id IS NULL)),
        ('marketing_spend', 'spend_id', 'not_null', (SELECT count(*) FROM marketing_spend WHERE spend_id IS NULL)),
        ('marketing_spend', 'spend_usd', 'not_null', (SELECT count(*) FROM marketing_spend WHERE spend_usd IS NULL)),
        ('therapist_signups', 'referral_source', 'accepted_values',
            (SELECT count(DISTINCT channel) FROM signups ANTI JOIN accepted USING (channel))),
        ('directory_sessions', 'therapist_id', 'relationships',
            (SELECT count(therapist_id) FROM directory_sessions ANTI JOIN therapist_signups USING (therapist_id)))
) AS tests (source_table, column_name, test_name, failures)
