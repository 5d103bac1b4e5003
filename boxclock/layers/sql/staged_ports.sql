-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_ports
QUALIFY row_number() OVER (
    PARTITION BY port_code
    ORDER BY loaded_at DESC, port_name DESC, country DESC
) = 1
