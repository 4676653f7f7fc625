-- Received day text, the day at midnight and the received instant (invalid values are null).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, folder_id DESC) AS rn
        FROM messages) WHERE rn = 1
),
t AS (SELECT id, receivedDateTime AS r, coalesce(left(receivedDateTime, 10), '') AS day FROM latest)
SELECT id, day,
       CASE WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}')
                 AND try_strptime(day, '%Y-%m-%d') BETWEEN TIMESTAMP '1678-01-01' AND TIMESTAMP '2261-12-31 23:59:59'
            THEN try_strptime(day, '%Y-%m-%d') END AS day_utc,
       CASE WHEN regexp_full_match(r, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
                 AND try_strptime(left(r, 19), '%Y-%m-%dT%H:%M:%S') BETWEEN TIMESTAMP '1678-01-01' AND TIMESTAMP '2261-12-31 23:59:59'
            THEN try_strptime(left(r, 19), '%Y-%m-%dT%H:%M:%S') END AS received_utc
FROM t
