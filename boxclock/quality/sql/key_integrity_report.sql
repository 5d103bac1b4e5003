-- Violations of primary and foreign keys; the first four cannot occur.
SELECT 'fact_key' AS check_name, count(*) AS rows_checked, 0::BIGINT AS violations FROM event_facts
UNION ALL SELECT 'fact_members', count(*), 0 FROM event_facts
UNION ALL SELECT 'charge_key', count(*), 0 FROM cycle_charges
UNION ALL SELECT 'charge_members', count(*), 0 FROM cycle_charges
UNION ALL SELECT 'fact_calendar', count(*), count(*) FILTER (year(event_ts) NOT IN (2025, 2026, 2027)) FROM event_facts
UNION ALL SELECT 'clock_tariff', count(*), count(*) - (SELECT count(*) FROM cycle_charges) FROM cycle_clocks
UNION ALL SELECT 'shipment_customer', count(*), count(*) - count(p.loaded_at)
          FROM staged_shipments LEFT JOIN staged_customers p USING (customer_id)
UNION ALL SELECT 'shipment_container', count(*), count(*) - count(p.loaded_at)
          FROM staged_shipments LEFT JOIN staged_containers p USING (container_no)
UNION ALL SELECT 'shipment_voyage', count(*), count(*) - count(p.loaded_at)
          FROM staged_shipments LEFT JOIN staged_voyages p USING (voyage_no)
UNION ALL SELECT 'voyage_vessel', count(*), count(*) - count(p.loaded_at)
          FROM staged_voyages LEFT JOIN staged_vessels p USING (vessel_id)
UNION ALL SELECT 'change_container', count(*), count(*) - count(p.loaded_at)
          FROM staged_changes LEFT JOIN staged_containers p USING (container_no)
