-- The charges by container and booking.
SELECT container_no, booking_ref, charge_type, customer_id, port_code, start_date, charge_days, is_open, charge_usd
FROM cycle_charges
