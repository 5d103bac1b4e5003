-- Form and check digit of each container number.
SELECT container_no, count(*) AS events,
       CASE WHEN regexp_matches(container_no, '^[A-Z0-9]{10}') THEN
           list_sum([if(code < 65, code - 48, code - 55 + (code - 56) // 10) << (place - 1)
                     FOR code, place IN [ascii(letter) FOR letter IN string_split(container_no[:10], '')]]) % 11 % 10
       END::INTEGER AS check_digit,
       regexp_full_match(container_no, '[A-Z]{3}[UJZ][0-9]{7}') AND container_no[11] = check_digit::VARCHAR AS is_valid
FROM staged_events
GROUP BY container_no
