-- The time at which the feed's age is judged.
SELECT TIMESTAMP '2026-06-30 02:00:00' AS checked_at
