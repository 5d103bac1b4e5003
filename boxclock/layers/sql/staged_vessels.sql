-- Per key the latest good row, and the greatest among rivals.
SELECT *
FROM good_vessels
QUALIFY row_number() OVER (
    PARTITION BY vessel_id
    ORDER BY loaded_at DESC, vessel_name DESC, imo_no DESC
) = 1
