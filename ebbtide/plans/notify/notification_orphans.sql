-- Orphaned notification rows: children whose key has no request, and requests with no child at all.
SELECT 'notification_details' AS table_name, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT notification_key) AS BIGINT) AS orphan_keys
FROM notification_details d
WHERE notification_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notification_requests r WHERE r.notification_key = d.notification_key)
UNION ALL
SELECT 'notification_errors', CAST(count(*) AS BIGINT), CAST(count(DISTINCT notification_key) AS BIGINT)
FROM notification_errors e
WHERE notification_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notification_requests r WHERE r.notification_key = e.notification_key)
UNION ALL
SELECT 'notification_requests', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT)
FROM notification_requests r
WHERE notification_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM notification_details d WHERE d.notification_key = r.notification_key)
  AND NOT EXISTS (SELECT 1 FROM notification_errors e WHERE e.notification_key = r.notification_key)
