-- Each voyage's booked, loaded and discharged bookings as sets.
WITH sets AS (
    SELECT voyage_no, vessel_id, arrival_ts,
           ARRAY(SELECT booking_ref FROM staged_shipments s WHERE s.voyage_no = y.voyage_no) AS b,
           list_distinct(ARRAY(SELECT booking_ref FROM staged_events e
                               WHERE e.voyage_no = y.voyage_no AND event_type = 'LOAD')) AS l,
           list_distinct(ARRAY(SELECT booking_ref FROM staged_events e
                               WHERE e.voyage_no = y.voyage_no AND event_type = 'DISC')) AS d
    FROM staged_voyages y
)
SELECT voyage_no, vessel_id, arrival_ts, len(b) AS booked, len(l) AS loaded, len(d) AS discharged,
       len(b) - len(list_intersect(b, l)) AS booked_not_loaded,
       len(l) - len(list_intersect(b, l)) AS loaded_not_booked,
       len(l) - len(list_intersect(l, d)) AS loaded_not_discharged
FROM sets
WHERE len(b) + len(l) + len(d) > 0
