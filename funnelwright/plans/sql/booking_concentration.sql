WITH ranked AS (
    SELECT
        channel,
        x,
        row_number() OVER (PARTITION BY channel ORDER BY x DESC) AS place,
        count(*) OVER (PARTITION BY channel) AS n
    FROM therapists, LATERAL (
        SELECT count(*) AS x FROM contacts WHERE contacts.therapist_id = therapists.therapist_id AND converted
    )
)
SELECT
    channel,
    count(*) AS therapists,
    count(*) FILTER (x = 0) AS unbooked_therapists,
    sum(x)::BIGINT AS bookings,
    sum(x) FILTER (place <= (n + 9) // 10) / nullif(sum(x), 0) AS top_decile_share,
    sum(x * (n + 1 - 2 * place)) / nullif(count(*) * sum(x), 0) AS gini
FROM ranked
GROUP BY channel
