-- Scanned messages of the week ending (exclusive) 2024-01-14: the latest record of each id (latest
-- export, greatest folder), if received in [2024-01-07, 2024-01-14) UTC in a reachable folder.
WITH RECURSIVE valid AS (
    SELECT * FROM folders
    WHERE regexp_replace(coalesce(id, ''), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
),
reach(folder_id) AS (
    SELECT id FROM valid WHERE parent_id IS NULL
    UNION
    SELECT v.id FROM valid v JOIN reach r ON v.parent_id = r.folder_id
),
m AS (
    SELECT id, folder_id, exported_at,
           CASE WHEN regexp_full_match(receivedDateTime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)')
                     AND try_strptime(left(receivedDateTime, 19), '%Y-%m-%dT%H:%M:%S') BETWEEN TIMESTAMP '1678-01-01' AND TIMESTAMP '2261-12-31 23:59:59'
                THEN try_strptime(left(receivedDateTime, 19), '%Y-%m-%dT%H:%M:%S') END AS received_utc
    FROM messages
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, folder_id DESC NULLS LAST) AS rn
    FROM m
)
SELECT id, folder_id, received_utc FROM latest
WHERE rn = 1 AND received_utc >= TIMESTAMP '2024-01-07 00:00:00' AND received_utc < TIMESTAMP '2024-01-14 00:00:00'
  AND folder_id IN (SELECT folder_id FROM reach)
