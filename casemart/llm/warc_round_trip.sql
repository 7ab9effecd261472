SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN latest END AS refers_to
FROM (
    SELECT *, payload_bytes >= 1000 AND page_id IS DISTINCT FROM latest AS revisits
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, strlen(coalesce(html, '')) AS payload_bytes,
               max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
        FROM pages
    )
)
