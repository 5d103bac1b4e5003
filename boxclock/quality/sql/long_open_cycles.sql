-- Valid cycles that have waited 60 days or more.
SELECT container_no, cycle_no, booking_ref, customer_id, port_code,
       if(charge_type = 'DEMURRAGE', 'GTOT', 'GTIN') AS waiting_for, start_date AS since_date,
       charge_days - 1 AS days_waiting
FROM cycle_clocks
WHERE is_open AND charge_days > 60
