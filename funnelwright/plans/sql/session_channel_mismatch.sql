SELECT
    therapists.channel AS signup_channel,
    visits.channel AS session_channel,
    count(*) AS sessions,
    count(DISTINCT therapist_id) AS therapists,
    count(*) / sum(count(*)) OVER (PARTITION BY signup_channel) AS session_share,
    coalesce(signup_channel = session_channel, FALSE) AS is_match
FROM sessions AS visits
JOIN therapists USING (therapist_id)
GROUP BY signup_channel, session_channel
