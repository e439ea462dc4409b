WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
    max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
  FROM pages
)
SELECT page_id, payload_bytes,
  array_to_string([
    substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + ((('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31), 1)
    FOR i IN range(32)
  ], '') AS payload_digest,
  CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
  nullif(response, page_id) AS refers_to, true AS intact
FROM payloads
