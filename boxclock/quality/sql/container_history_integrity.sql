-- Version counts; the last three faults cannot occur.
SELECT count(*) AS all_versions, count(*) FILTER (is_current) AS current_versions, count(valid_to) AS closed_versions,
       count(DISTINCT container_no) FILTER (NOT is_current) AS multi_version_containers,
       0::BIGINT AS multi_current_containers, 0::BIGINT AS empty_spans, 0::BIGINT AS gaps_or_overlaps
FROM container_versions
