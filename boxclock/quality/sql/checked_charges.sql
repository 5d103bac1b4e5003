-- The charges that the checks audit.
SELECT * FROM cycle_charges
