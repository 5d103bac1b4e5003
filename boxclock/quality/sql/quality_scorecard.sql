-- Checks by severity and outcome, and cycles in quarantine.
SELECT count(*) FILTER (severity = 'error' AND status = 'pass') AS error_checks_passed,
       count(*) FILTER (severity = 'error' AND status = 'fail') AS error_checks_failed,
       count(*) FILTER (severity = 'warning' AND status = 'pass') AS warning_checks_passed,
       count(*) FILTER (severity = 'warning' AND status = 'fail') AS warning_checks_failed,
       (SELECT count(*) FROM cycle_quarantine) AS quarantined_cycles
FROM check_results
