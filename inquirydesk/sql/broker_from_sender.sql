-- Sender-domain bucket: lowest-priority domain rule contained in the domain, else Others.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, folder_id DESC) AS rn
        FROM messages) WHERE rn = 1
),
dom AS (
    SELECT id,
           regexp_extract(lower(regexp_replace(coalesce("from".emailAddress.address, ''),
                                               '^[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}\x{a}\x{b}\x{c}\x{d}\x{1c}\x{1d}\x{1e}\x{1f}\x{20}\x{85}\x{a0}\x{1680}\x{2000}\x{2001}\x{2002}\x{2003}\x{2004}\x{2005}\x{2006}\x{2007}\x{2008}\x{2009}\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '[^@]*$') AS domain
    FROM latest
)
SELECT dom.id, coalesce(arg_min(r.bucket, r.priority), 'Others') AS bucket
FROM dom LEFT JOIN broker_domains r ON contains(dom.domain, r.domain)
GROUP BY dom.id
