-- What becomes of the rows of each reference table.
WITH counts(table_name, rows_read, rows_good, rows_staged) AS (
    SELECT 'raw_port', count(*), (SELECT count(*) FROM good_ports), (SELECT count(*) FROM staged_ports)
    FROM raw_port
    UNION ALL
    SELECT 'raw_customer', count(*), (SELECT count(*) FROM good_customers), (SELECT count(*) FROM staged_customers)
    FROM raw_customer
    UNION ALL
    SELECT 'raw_vessel', count(*), (SELECT count(*) FROM good_vessels), (SELECT count(*) FROM staged_vessels)
    FROM raw_vessel
    UNION ALL
    SELECT 'raw_container', count(*), (SELECT count(*) FROM good_containers), (SELECT count(*) FROM staged_containers)
    FROM raw_container
    UNION ALL
    SELECT 'raw_container_change', count(*), (SELECT count(*) FROM good_changes), (SELECT count(*) FROM staged_changes)
    FROM raw_container_change
    UNION ALL
    SELECT 'raw_voyage', count(*), (SELECT count(*) FROM good_voyages), (SELECT count(*) FROM staged_voyages)
    FROM raw_voyage
    UNION ALL
    SELECT 'raw_shipment', count(*), (SELECT count(*) FROM good_shipments), (SELECT count(*) FROM staged_shipments)
    FROM raw_shipment
    UNION ALL
    SELECT 'raw_tariff_tier', count(*), (SELECT count(*) FROM good_tiers), (SELECT count(*) FROM staged_tiers)
    FROM raw_tariff_tier
)
SELECT table_name, rows_read, rows_read - rows_good AS rows_bad, rows_good - rows_staged AS rows_superseded, rows_staged
FROM counts
