WITH declared (source_table, columns) AS (
    VALUES
        ('therapist_signups',
            ['therapist_id', 'signup_date', 'referral_source', 'state', 'insurance_accepted', 'active_6m']),
        ('directory_sessions', ['session_id', 'therapist_id', 'session_date', 'channel', 'page_views']),
        ('contact_requests', ['request_id', 'therapist_id', 'session_id', 'request_date', 'converted']),
        ('marketing_spend', ['spend_id', 'channel', 'spend_date', 'spend_usd', 'campaign'])
),
content AS (
    SELECT
        file_name,
        line_no,
        split_part(file_name, '/', 1) AS source_table,
        regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS line
    FROM csv_lines
),
split AS (
    SELECT
        *,
        CASE WHEN line || ',' SIMILAR TO '(("([^"]|"")*"|[^",]*),)+' THEN [
            nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM content
),
classified AS (
    SELECT
        record.*,
        [list_position(header.fields, name) FOR name IN columns] AS positions,
        CASE
            WHEN (list_sort([name FOR name IN header.fields IF name IN columns]) = list_sort(columns)) IS NOT TRUE
                THEN 'bad_header'
            WHEN len(record.fields) = len(header.fields) THEN 'loaded'
            ELSE 'malformed'
        END AS status
    FROM split AS record
    LEFT JOIN declared USING (source_table)
    LEFT JOIN split AS header ON header.file_name = record.file_name AND header.line_no = 1
    WHERE record.line_no > 1 AND record.line <> ''
)
SELECT
    file_name,
    line_no,
    source_table,
    status,
    if(status = 'loaded', [fields[p] FOR p IN positions], NULL) AS field_values
FROM classified
