-- Rows removed per table and budget batch (1000 rows, at most 200 batches) at 2026-06-30 03:00,
-- with running totals and each table's batch count; batch 0 when nothing is removed.
WITH counts AS (
    SELECT 'login_archive' AS table_name, count(*) FILTER (WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR) AS rows_removed, count(*) FILTER (WHERE NOT COALESCE(login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR, false)) AS rows_kept FROM login_archive
    UNION ALL SELECT 'failed_login_archive', count(*) FILTER (WHERE login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR), count(*) FILTER (WHERE NOT COALESCE(login_date <= CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 1 YEAR, false)) FROM failed_login_archive
    UNION ALL SELECT 'recovery_actions', count(*) FILTER (WHERE status_id IN (1, 3, 6, 7) AND creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY), count(*) FILTER (WHERE NOT COALESCE(status_id IN (1, 3, 6, 7) AND creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY, false)) FROM recovery_actions
    UNION ALL SELECT 'reservations', count(*) FILTER (WHERE reserve_status_id = 1 AND last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH), count(*) FILTER (WHERE NOT COALESCE(reserve_status_id = 1 AND last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH, false)) FROM reservations
    UNION ALL SELECT 'invalid_reservations', count(*) FILTER (WHERE last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH), count(*) FILTER (WHERE NOT COALESCE(last_updated < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH, false)) FROM invalid_reservations
    UNION ALL SELECT 'tokens', count(*) FILTER (WHERE status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH), count(*) FILTER (WHERE NOT COALESCE(status_id IN (1, 2, 3) AND lastupdate_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 3 MONTH, false)) FROM tokens
    UNION ALL SELECT 'transaction_log', count(*) FILTER (WHERE creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY), count(*) FILTER (WHERE NOT COALESCE(creation_date < CAST(TIMESTAMP '2026-06-30 03:00:00' AS DATE) - INTERVAL 31 DAY, false)) FROM transaction_log
),
b AS (
    SELECT table_name, least(rows_removed, 200000) AS n,
           CAST(ceil(least(rows_removed, 200000) / 1000.0) AS INTEGER) AS batches
    FROM counts
),
r AS (
    SELECT table_name, n, batches,
           unnest(CASE WHEN batches > 0 THEN generate_series(1, batches) ELSE [0] END) AS batch
    FROM b
),
c AS (
    SELECT table_name, batch, batches,
           CASE WHEN batch = 0 THEN 0 ELSE least(1000, n - 1000 * (batch - 1)) END AS rows_removed
    FROM r
)
SELECT table_name, CAST(batch AS INTEGER) AS batch, CAST(rows_removed AS BIGINT) AS rows_removed,
       CAST(sum(rows_removed) OVER (PARTITION BY table_name ORDER BY batch) AS BIGINT) AS running_total,
       CAST(batches AS INTEGER) AS batches
FROM c
