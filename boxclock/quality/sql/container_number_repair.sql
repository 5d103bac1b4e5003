-- The fleet number that each invalid number was meant to be.
WITH invalid AS (
    SELECT container_no, events, regexp_replace(container_no, '[^A-Z0-9]', '', 'g')[:10] AS stem,
           stem || list_sum([if(code < 65, code - 48, code - 55 + (code - 56) // 10) << (place - 1)
                             FOR code, place IN [ascii(letter) FOR letter IN regexp_extract_all(stem, '.')]]) % 11 % 10
               AS meant
    FROM container_number_validation
    WHERE NOT is_valid
)
SELECT i.container_no, events, c.container_no AS suggested_no, c.container_type
FROM invalid i
LEFT JOIN staged_containers c ON c.container_no = i.meant AND regexp_full_match(c.container_no, '[A-Z]{3}[UJZ][0-9]{7}')
