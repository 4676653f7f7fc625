-- Messages per folder (one row per message id: latest export, greatest folder), rolled up along
-- each folder's single placement: its shallowest path from a root, ties broken by the smaller
-- sequence of (sibling_no, id) steps.  Every loop-free path is enumerated, then the best is kept.
WITH RECURSIVE valid AS (
    SELECT * FROM folders
    WHERE regexp_replace(coalesce(id, ''), '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> ''
),
paths(folder_id, depth, folder_path, id_path, sort_path) AS (
    SELECT id, 0, [sibling_no], [id], [{'n': sibling_no, 'i': id}]
    FROM valid WHERE parent_id IS NULL
    UNION ALL
    SELECT v.id, p.depth + 1, list_append(p.folder_path, v.sibling_no), list_append(p.id_path, v.id),
           list_append(p.sort_path, {'n': v.sibling_no, 'i': v.id})
    FROM valid v JOIN paths p ON v.parent_id = p.folder_id
    WHERE NOT list_contains(p.id_path, v.id)
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY folder_id ORDER BY depth, sort_path) AS rn FROM paths)
    WHERE rn = 1
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, folder_id DESC) AS rn
        FROM messages) WHERE rn = 1
),
own AS (SELECT folder_id, count(*) AS own FROM latest GROUP BY folder_id),
placed AS (
    SELECT b.folder_id, b.folder_path, b.id_path, coalesce(o.own, 0) AS own
    FROM best b LEFT JOIN own o USING (folder_id)
)
SELECT x.folder_id, x.folder_path, x.own,
       (SELECT sum(y.own) FROM placed y WHERE list_contains(y.id_path, x.folder_id)) AS total
FROM placed x
