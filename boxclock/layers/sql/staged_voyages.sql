-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_voyages
QUALIFY row_number() OVER (
    PARTITION BY voyage_no
    ORDER BY loaded_at DESC, vessel_id DESC, origin_port DESC, destination_port DESC, departure_ts DESC, arrival_ts DESC
) = 1
