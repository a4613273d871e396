-- Every landed file, and the packed file of its log and UTC day.
SELECT path, body, received_at, split_part(path, '/', 1) AS log,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') || '-' || split_part(path, '/', 1) || '.parquet' AS packed_in
FROM log_files
