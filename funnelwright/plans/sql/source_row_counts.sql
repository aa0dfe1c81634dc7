SELECT 'therapist_signups' AS source_table, count(*) AS row_count FROM therapist_signups
UNION ALL
SELECT 'directory_sessions', count(*) FROM directory_sessions
UNION ALL
SELECT 'contact_requests', count(*) FROM contact_requests
UNION ALL
SELECT 'marketing_spend', count(*) FROM marketing_spend
