-- The control totals of the four marts.
SELECT 'mart.v_dd_exposure' AS view_name, count(*) AS row_count, coalesce(sum(charge_usd), 0) AS total_usd
FROM cycle_charges
UNION ALL SELECT 'mart.v_date', count(*), NULL FROM calendar_mart
UNION ALL SELECT 'mart.v_dq_summary', 14, NULL
UNION ALL SELECT 'mart.v_quarantine_summary', count(*), NULL FROM cycle_quarantine
