-- To, Cc and Bcc addresses joined by ';' with case, padding and blanks kept.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, folder_id DESC) AS rn
        FROM messages) WHERE rn = 1
)
SELECT id,
       coalesce(array_to_string(list_transform(toRecipients, lambda x: coalesce(x.emailAddress.address, '')), ';'), '') AS to_email,
       coalesce(array_to_string(list_transform(ccRecipients, lambda x: coalesce(x.emailAddress.address, '')), ';'), '') AS cc_email,
       coalesce(array_to_string(list_transform(bccRecipients, lambda x: coalesce(x.emailAddress.address, '')), ';'), '') AS bcc_email
FROM latest
