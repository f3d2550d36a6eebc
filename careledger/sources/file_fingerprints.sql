-- File fingerprints: each archive file rebuilt as its lines in line order,
-- each followed by a line feed, in UTF-8; its name, byte size and SHA-256.
-- Repeated (file_path, line_number) rows are copies of one line.
WITH lines AS (
    SELECT DISTINCT file_path, line_number, line FROM snapshot_lines
)
SELECT
    file_path,
    regexp_extract(file_path, '[^/]+$') AS file_name,
    CAST(sum(strlen(line) + 1) AS BIGINT) AS size_bytes,
    sha256(string_agg(line || chr(10), '' ORDER BY line_number)) AS sha256
FROM lines
GROUP BY file_path
