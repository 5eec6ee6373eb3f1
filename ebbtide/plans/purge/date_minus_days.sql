-- Per recovery action, the date 31 days before its creation date.
SELECT action_id, CAST(CAST(creation_date AS DATE) - INTERVAL 31 DAY AS DATE) AS minus_31 FROM recovery_actions
