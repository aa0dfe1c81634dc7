SELECT source_table, channel, count(*) AS row_count
FROM (
    SELECT 'therapist_signups' AS source_table, channel FROM signups
    UNION ALL
    SELECT 'directory_sessions', channel FROM sessions
    UNION ALL
    SELECT 'marketing_spend', channel FROM spend
)
WHERE channel NOT IN (FROM accepted)
GROUP BY ALL
