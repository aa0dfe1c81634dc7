WITH counts AS (
    SELECT metric, channel, count(*) AS n, count(*) FILTER (flag) AS hits
    FROM (
        SELECT
            channel,
            unnest(['insurance_accepted', 'active_6m']) AS metric,
            unnest([insurance_accepted, active_6m]) AS flag
        FROM signups
        JOIN accepted USING (channel)
    )
    GROUP BY ALL
)
SELECT
    metric,
    a.channel AS channel_a,
    b.channel AS channel_b,
    a.n AS signups_a,
    b.n AS signups_b,
    a.hits / a.n AS rate_a,
    b.hits / b.n AS rate_b,
    (rate_a - rate_b) / nullif(sqrt(p * (1 - p) * (1 / a.n + 1 / b.n)), 0) AS z_score,
    coalesce(abs(z_score) > 1.96, FALSE) AS is_significant
FROM counts AS a JOIN counts AS b USING (metric), LATERAL (SELECT (a.hits + b.hits) / (a.n + b.n) AS p)
WHERE a.channel < b.channel
