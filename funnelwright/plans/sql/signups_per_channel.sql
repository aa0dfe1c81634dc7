SELECT channel, count(*) AS signups FROM signups GROUP BY channel
