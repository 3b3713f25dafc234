WITH placed AS (
    SELECT *, row_number() OVER in_time AS place, lead(effective_start) OVER in_time AS next_start
    FROM vehicle_history
    WINDOW in_time AS (PARTITION BY policy_id ORDER BY effective_start, effective_end NULLS LAST, version_no)
)
SELECT policy_id, count(*) AS stored_rows, count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (effective_end < next_start) AS gap_count,
    count(next_start) FILTER (effective_end IS NULL OR effective_end > next_start) AS overlap_count,
    count(*) FILTER (version_no <> place) AS misnumbered
FROM placed
GROUP BY policy_id
HAVING current_rows <> 1 OR gap_count > 0 OR overlap_count > 0 OR misnumbered > 0
