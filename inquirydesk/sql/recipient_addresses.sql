-- All recipient addresses lower-cased, To then Cc then Bcc, null and empty ones dropped.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, folder_id DESC) AS rn
        FROM messages) WHERE rn = 1
)
SELECT id,
       list_filter(
           list_transform(
               list_concat(coalesce(toRecipients, []), coalesce(ccRecipients, []), coalesce(bccRecipients, [])),
               lambda x: lower(x.emailAddress.address)),
           lambda a: a IS NOT NULL AND a <> '') AS addresses
FROM latest
