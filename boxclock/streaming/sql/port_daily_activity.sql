-- Moves per port and event day.
SELECT port_code, event_ts::DATE AS event_date,
       count(*) FILTER (event_type = 'LOAD') AS loads, count(*) FILTER (event_type = 'DISC') AS discharges,
       count(*) FILTER (event_type = 'GTOT') AS gate_outs, count(*) FILTER (event_type = 'GTIN') AS gate_ins,
       gate_ins - loads AS empty_surplus
FROM event_facts
GROUP BY port_code, event_date
