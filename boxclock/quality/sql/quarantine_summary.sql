-- Cycles with an issue, by issue and in total.
SELECT coalesce(issue, 'TOTAL') AS issue, count(*) AS cycles
FROM cycle_quarantine
GROUP BY ROLLUP (issue)
