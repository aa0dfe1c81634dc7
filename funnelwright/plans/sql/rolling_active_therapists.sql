SELECT
    accepted.channel,
    report_date,
    count(DISTINCT therapist_id) FILTER (days_ago < 1) AS active_1d,
    count(DISTINCT therapist_id) FILTER (days_ago < 7) AS active_7d,
    count(DISTINCT therapist_id) AS active_28d
FROM accepted
CROSS JOIN report_days
LEFT JOIN (SELECT channel, therapist_id, session_date, unnest(range(28))::INTEGER AS days_ago FROM sessions) AS visits
    ON visits.channel = accepted.channel AND session_date + days_ago = report_date
GROUP BY ALL
