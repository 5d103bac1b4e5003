"""Reports on exposure, customers, billing, dwell times, the fleet and pipeline loads."""
