SELECT *, false AS email_notified, TIMESTAMP '2024-03-20 14:00:00' AS inserted_ts
FROM {costly_incidents}
