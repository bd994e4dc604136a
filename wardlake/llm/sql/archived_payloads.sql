-- What the archives hold for each page: equal payloads of 100 bytes or more are stored once.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND first < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first, NULL) AS refers_to
FROM payloads
