-- The demurrage and detention spans of the valid cycles.
SELECT container_no, cycle_no, span.charge_type AS charge_type, booking_ref, container_type, owner_type, customer_id,
       port_code, span.start_ts::DATE AS start_date,
       (coalesce(span.end_ts::DATE, as_of_date) - start_date + 1)::INTEGER AS charge_days,
       span.end_ts IS NULL AS is_open, as_of_date
FROM (
    SELECT *, (SELECT as_of_date FROM as_of_day) AS as_of_date,
           unnest([{charge_type: 'DEMURRAGE', start_ts: disc_ts, end_ts: gtot_ts},
                   {charge_type: 'DETENTION', start_ts: gtot_ts, end_ts: gtin_ts}]) AS span
    FROM import_cycles
    WHERE issue IS NULL
)
WHERE span.start_ts IS NOT NULL
