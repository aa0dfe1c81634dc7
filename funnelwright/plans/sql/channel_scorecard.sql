SELECT
    channel,
    count(*) AS signups,
    floor(100 * count(*) FILTER (insurance_accepted) / count(*) + 0.5)::INTEGER AS insurance_pct,
    floor(100 * count(*) FILTER (active_6m) / count(*) + 0.5)::INTEGER AS retention_pct,
    rank() OVER (ORDER BY count(*) DESC)::INTEGER AS volume_rank
FROM signups
GROUP BY channel
