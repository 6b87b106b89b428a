-- uses: lap_checks
SELECT check_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM (
    SELECT count(*) AS checked_rows, count(nullif(COLUMNS([
        'session_key', 'sectors_present', 'compound_known', 'lap_number_range',
        'lap_time_range', 'sector_range', 'sector_sum', 'lap_unique'
    ]), false))
    FROM lap_checks
) UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (checked_rows))))
