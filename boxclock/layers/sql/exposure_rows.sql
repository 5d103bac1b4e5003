-- Each charge with customer, port and calendar attributes.
SELECT container_no, cycle_no, charge_type, booking_ref, container_type, owner_type,
       customer_id, coalesce(customer_name, 'Unknown') AS customer_name, coalesce(segment, 'Unknown') AS segment,
       port_code, coalesce(port_name, 'Unknown') AS port_name, coalesce(country, 'XX') AS country,
       start_date, strftime(start_date, '%Y-%m') AS year_month, charge_days, charge_usd,
       is_open::INTEGER AS is_open, (charge_usd > 0)::INTEGER AS over_free_time, as_of_date
FROM cycle_charges
LEFT JOIN staged_customers USING (customer_id)
LEFT JOIN staged_ports USING (port_code)
