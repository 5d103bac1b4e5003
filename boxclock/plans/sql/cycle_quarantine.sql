-- The cycles with an issue.
SELECT container_no, booking_ref, issue, disc_ts, gtot_ts, gtin_ts
FROM import_cycles
WHERE issue IS NOT NULL
