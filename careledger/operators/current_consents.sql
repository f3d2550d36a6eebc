-- Current consent per (patient, program code), NULLs forming their own
-- groups: newest completion time (request time where not completed), then
-- consent id (binary text), NULLs last.  DuckDB over snapshot_lines.
WITH documents AS (
WITH lines AS (
    SELECT DISTINCT file_path, line_number, line FROM snapshot_lines
),
trimmed AS (
    SELECT
        file_path,
        line_number,
        split_part(file_path, '/', 2) AS collection,
        trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS body
    FROM lines
),
objects AS (
    SELECT
        *,
        body = '' AS is_blank,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM trimmed
),
fields AS (
    SELECT
        *,
        json_extract_string(doc, '$.source_id') AS source_id,
        json_extract_string(doc, '$.source_collection') AS source_collection,
        json_extract_string(doc, '$.extracted_at') AS extracted_text,
        json_extract_string(doc, '$.source_updated_at') AS updated_text,
        CASE WHEN json_type(doc, '$.raw_doc') <> 'NULL' THEN CAST(json_extract(doc, '$.raw_doc') AS VARCHAR) END AS raw_doc
    FROM objects
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(extracted_text, '^(\d{4}-\d{2}-\d{2}|\d{8})([T ](\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{4}(\d{2}([.,]\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN
            CASE WHEN regexp_matches(extracted_text, '[T ].*(Z|[+-]\d{2}(:?\d{2})?)$')
                THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(extracted_text, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                ELSE TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(extracted_text, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMP)
            END
        END AS extracted_at,
        CASE WHEN regexp_full_match(updated_text, '^(\d{4}-\d{2}-\d{2}|\d{8})([T ](\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{4}(\d{2}([.,]\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN
            CASE WHEN regexp_matches(updated_text, '[T ].*(Z|[+-]\d{2}(:?\d{2})?)$')
                THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(updated_text, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
                ELSE TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(updated_text, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMP)
            END
        END AS source_updated_at
    FROM fields
),
parsed AS (
    SELECT
        *,
        CASE
            WHEN is_blank THEN NULL
            WHEN doc IS NULL THEN 'BAD_JSON'
            WHEN source_collection IS NULL OR source_collection <> collection THEN 'COLLECTION_MISMATCH'
            WHEN source_id IS NULL OR raw_doc IS NULL OR extracted_text IS NULL THEN 'MISSING_FIELD'
            WHEN extracted_at IS NULL OR (updated_text IS NOT NULL AND source_updated_at IS NULL) THEN 'BAD_TIMESTAMP'
        END AS reason
    FROM typed
),
stop AS (
    SELECT min(file_path) AS first_failed FROM parsed WHERE reason IS NOT NULL
),
applied AS (
    SELECT parsed.*
    FROM parsed, stop
    WHERE NOT is_blank AND reason IS NULL AND (stop.first_failed IS NULL OR file_path < stop.first_failed)
),
ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY source_collection, source_id ORDER BY file_path DESC, line_number DESC) AS arrival
    FROM applied
)
SELECT source_collection, source_id, extracted_at, source_updated_at, raw_doc
FROM ranked
WHERE arrival = 1
),
consents AS (
    SELECT
        source_id AS consent_id,
        NULLIF(trim(json_extract_string(raw_doc, '$.enrollment_id'), ' '), '') AS enrollment_id,
        NULLIF(trim(json_extract_string(raw_doc, '$.patient_id'), ' '), '') AS patient_id,
        NULLIF(trim(json_extract_string(raw_doc, '$.program_code'), ' '), '') AS program_code,
        upper(NULLIF(trim(json_extract_string(raw_doc, '$.status'), ' '), '')) AS consent_status,
        upper(NULLIF(trim(json_extract_string(raw_doc, '$.method'), ' '), '')) AS consent_method,
        CASE WHEN json_type(raw_doc, '$.requested_at') = 'OBJECT' THEN CASE WHEN json_type(raw_doc, '$.requested_at."$date"') = 'OBJECT' THEN epoch_ms(TRY_CAST(json_extract_string(raw_doc, '$.requested_at."$date"."$numberLong"') AS BIGINT)) ELSE CASE WHEN regexp_full_match(json_extract_string(raw_doc, '$.requested_at."$date"'), '^(\d{4}-\d{2}-\d{2}|\d{8})([T ](\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{4}(\d{2}([.,]\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN CASE WHEN regexp_matches(json_extract_string(raw_doc, '$.requested_at."$date"'), '[T ].*(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(json_extract_string(raw_doc, '$.requested_at."$date"'), '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(json_extract_string(raw_doc, '$.requested_at."$date"'), '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMP) END END END END AS requested_at,
        CASE WHEN json_type(raw_doc, '$.completed_at') = 'OBJECT' THEN CASE WHEN json_type(raw_doc, '$.completed_at."$date"') = 'OBJECT' THEN epoch_ms(TRY_CAST(json_extract_string(raw_doc, '$.completed_at."$date"."$numberLong"') AS BIGINT)) ELSE CASE WHEN regexp_full_match(json_extract_string(raw_doc, '$.completed_at."$date"'), '^(\d{4}-\d{2}-\d{2}|\d{8})([T ](\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{4}(\d{2}([.,]\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN CASE WHEN regexp_matches(json_extract_string(raw_doc, '$.completed_at."$date"'), '[T ].*(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(json_extract_string(raw_doc, '$.completed_at."$date"'), '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(json_extract_string(raw_doc, '$.completed_at."$date"'), '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMP) END END END END AS completed_at,
        extracted_at,
        source_updated_at
    FROM documents
    WHERE source_collection = 'consents'
)
, ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY patient_id, program_code
            ORDER BY coalesce(completed_at, requested_at) DESC NULLS LAST, consent_id DESC NULLS LAST
        ) AS pick
    FROM consents
)
SELECT patient_id, program_code, consent_id, enrollment_id, consent_status, consent_method, requested_at, completed_at
FROM ranked
WHERE pick = 1
