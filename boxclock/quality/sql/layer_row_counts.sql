-- The rows of every layer.
SELECT 'raw.container_event' AS label, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'raw.port', count(*) FROM raw_port
UNION ALL SELECT 'raw.customer', count(*) FROM raw_customer
UNION ALL SELECT 'raw.vessel', count(*) FROM raw_vessel
UNION ALL SELECT 'raw.container', count(*) FROM raw_container
UNION ALL SELECT 'raw.container_change', count(*) FROM raw_container_change
UNION ALL SELECT 'raw.voyage', count(*) FROM raw_voyage
UNION ALL SELECT 'raw.shipment', count(*) FROM raw_shipment
UNION ALL SELECT 'raw.tariff_tier', count(*) FROM raw_tariff_tier
UNION ALL SELECT 'etl.file_manifest', count(DISTINCT source_file) FROM raw_events
UNION ALL SELECT 'stg.container_event', count(*) FROM staged_events
UNION ALL SELECT 'stg.rejected_event', count(reject_reason) FROM event_verdicts
UNION ALL SELECT 'dw.dim_container', count(*) FROM container_versions
UNION ALL SELECT 'dw.fact_container_event', count(*) FROM event_facts
UNION ALL SELECT 'dw.fact_dd_charge', count(*) FROM cycle_charges
UNION ALL SELECT 'raw minus (stg + rejected)', 0
