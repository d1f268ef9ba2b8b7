SELECT source_file, file_date, count(*) AS row_count, count(DISTINCT movement_id) AS distinct_movements,
       count(*) - count(DISTINCT movement_id) AS duplicate_rows,
       count(*) FILTER (WHERE unit_number IS NULL) AS null_unit_rows,
       count(*) FILTER (WHERE CAST(CAST(movement_time AS TIMESTAMP) AS DATE) < file_date - 1) AS late_rows,
       min(movement_time)::TIMESTAMP AS first_movement_time, max(movement_time)::TIMESTAMP AS last_movement_time
FROM (SELECT *, TRY_CAST(regexp_extract(source_file, 'tos_export/(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS file_date
      FROM container_movements)
GROUP BY 1, 2
