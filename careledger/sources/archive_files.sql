-- Archive files: one row per file with its collection, snapshot date, line
-- count (largest line number, blank lines included) and load order (rank of
-- the path in ascending binary order).  DuckDB over the snapshot_lines table.
SELECT
    file_path,
    split_part(file_path, '/', 2) AS collection,
    TRY_CAST(NULLIF(regexp_extract(split_part(file_path, '/', 3), '^date=(\d{4}-\d{2}-\d{2})$', 1), '') AS DATE) AS archive_date,
    CAST(max(line_number) AS BIGINT) AS line_count,
    CAST(row_number() OVER (ORDER BY file_path) AS INTEGER) AS load_order
FROM snapshot_lines
GROUP BY file_path
