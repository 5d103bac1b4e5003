-- The totals by which two warehouses are reconciled.
SELECT count(*) - count(reject_reason) AS staged_events, count(reject_reason) AS rejected_rows,
       count(*) FILTER (reject_reason = 'duplicate of loaded event') AS loaded_duplicates,
       (SELECT count(*) FROM cycle_quarantine) AS quarantined_cycles,
       (SELECT count(*) FROM cycle_charges) AS charge_rows,
       (SELECT coalesce(sum(charge_usd), 0) FROM cycle_charges) AS total_usd,
       (SELECT count(*) > 0 FROM charge_formula_check WHERE mismatches > 0) AS stops_next_run
FROM event_verdicts
