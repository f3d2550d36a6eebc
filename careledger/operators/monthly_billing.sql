-- Monthly billing: staged billing exports grouped by patient, program code
-- and the month as sent (NULLs form their own groups): greatest customer id,
-- row count, any-true candidate flag, summed amounts and greatest currency.
-- DuckDB over the vob_feed, billing_feed and roster_feed tables.
WITH exports AS (
WITH vob_files_records AS (
    SELECT DISTINCT * FROM vob_feed
),
vob_files_checked AS (
    SELECT
        file_name,
        row_number,
        CASE
            WHEN vob_id IS NULL THEN 'vob_id|SHORT_RECORD'
            WHEN patient_id IS NULL THEN 'patient_id|SHORT_RECORD'
            WHEN customer_id IS NULL THEN 'customer_id|SHORT_RECORD'
            WHEN payer_name IS NULL THEN 'payer_name|SHORT_RECORD'
            WHEN member_reference IS NULL THEN 'member_reference|SHORT_RECORD'
            WHEN coverage_status IS NULL THEN 'coverage_status|SHORT_RECORD'
            WHEN verified_on IS NULL THEN 'verified_on|SHORT_RECORD'
            WHEN verified_on <> '' AND (CASE WHEN regexp_full_match(verified_on, '^(\d{4}-\d{2}-\d{2}|\d{8})$') THEN TRY_CAST(regexp_replace(verified_on, '^(\d{4})(\d{2})(\d{2})$', '\1-\2-\3') AS DATE) END) IS NULL THEN 'verified_on|BAD_VALUE'
            WHEN program IS NULL THEN 'program|SHORT_RECORD'
            WHEN estimated_copay IS NULL THEN 'estimated_copay|SHORT_RECORD'
            WHEN estimated_copay <> '' AND (CASE WHEN regexp_full_match(estimated_copay, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(estimated_copay) AS DECIMAL(12,2)) END) IS NULL THEN 'estimated_copay|BAD_VALUE'
            WHEN vob_id = '' THEN 'vob_id|EMPTY_KEY'
        END AS error
    FROM vob_files_records
),
billing_exports_records AS (
    SELECT DISTINCT * FROM billing_feed
),
billing_exports_checked AS (
    SELECT
        file_name,
        row_number,
        CASE
            WHEN export_id IS NULL THEN 'export_id|SHORT_RECORD'
            WHEN patient_id IS NULL THEN 'patient_id|SHORT_RECORD'
            WHEN customer_id IS NULL THEN 'customer_id|SHORT_RECORD'
            WHEN patient_month IS NULL THEN 'patient_month|SHORT_RECORD'
            WHEN patient_month <> '' AND (CASE WHEN regexp_full_match(patient_month, '^(\d{4}-\d{2}-\d{2}|\d{8})$') THEN TRY_CAST(regexp_replace(patient_month, '^(\d{4})(\d{2})(\d{2})$', '\1-\2-\3') AS DATE) END) IS NULL THEN 'patient_month|BAD_VALUE'
            WHEN program IS NULL THEN 'program|SHORT_RECORD'
            WHEN billable_candidate IS NULL THEN 'billable_candidate|SHORT_RECORD'
            WHEN billable_candidate <> '' AND (CASE lower(regexp_replace(billable_candidate, '^\s+|\s+$', '', 'g')) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END) IS NULL THEN 'billable_candidate|BAD_VALUE'
            WHEN amount IS NULL THEN 'amount|SHORT_RECORD'
            WHEN amount <> '' AND (CASE WHEN regexp_full_match(amount, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(amount) AS DECIMAL(12,2)) END) IS NULL THEN 'amount|BAD_VALUE'
            WHEN currency IS NULL THEN 'currency|SHORT_RECORD'
            WHEN currency <> '' AND (CASE WHEN length(rtrim(currency, ' ')) <= 3 THEN rtrim(currency, ' ') END) IS NULL THEN 'currency|BAD_VALUE'
            WHEN exported_at IS NULL THEN 'exported_at|SHORT_RECORD'
            WHEN exported_at <> '' AND (CASE WHEN regexp_full_match(exported_at, '^(\d{4}-\d{2}-\d{2}|\d{8})([T ](\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{4}(\d{2}([.,]\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN CASE WHEN regexp_matches(exported_at, '[T ].*(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(exported_at, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(exported_at, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMP) END END) IS NULL THEN 'exported_at|BAD_VALUE'
            WHEN export_id = '' THEN 'export_id|EMPTY_KEY'
        END AS error
    FROM billing_exports_records
),
customer_roster_upload_records AS (
    SELECT DISTINCT * FROM roster_feed
),
customer_roster_upload_checked AS (
    SELECT
        file_name,
        row_number,
        CASE
            WHEN roster_record_id IS NULL THEN 'roster_record_id|SHORT_RECORD'
            WHEN customer_id IS NULL THEN 'customer_id|SHORT_RECORD'
            WHEN patient_id IS NULL THEN 'patient_id|SHORT_RECORD'
            WHEN provider_id IS NULL THEN 'provider_id|SHORT_RECORD'
            WHEN first_name IS NULL THEN 'first_name|SHORT_RECORD'
            WHEN last_name IS NULL THEN 'last_name|SHORT_RECORD'
            WHEN date_of_birth IS NULL THEN 'date_of_birth|SHORT_RECORD'
            WHEN date_of_birth <> '' AND (CASE WHEN regexp_full_match(date_of_birth, '^(\d{4}-\d{2}-\d{2}|\d{8})$') THEN TRY_CAST(regexp_replace(date_of_birth, '^(\d{4})(\d{2})(\d{2})$', '\1-\2-\3') AS DATE) END) IS NULL THEN 'date_of_birth|BAD_VALUE'
            WHEN state IS NULL THEN 'state|SHORT_RECORD'
            WHEN state <> '' AND (CASE WHEN length(rtrim(state, ' ')) <= 2 THEN rtrim(state, ' ') END) IS NULL THEN 'state|BAD_VALUE'
            WHEN phone IS NULL THEN 'phone|SHORT_RECORD'
            WHEN program_interest IS NULL THEN 'program_interest|SHORT_RECORD'
            WHEN uploaded_at IS NULL THEN 'uploaded_at|SHORT_RECORD'
            WHEN uploaded_at <> '' AND (CASE WHEN regexp_full_match(uploaded_at, '^(\d{4}-\d{2}-\d{2}|\d{8})([T ](\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{4}(\d{2}([.,]\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN CASE WHEN regexp_matches(uploaded_at, '[T ].*(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(uploaded_at, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(uploaded_at, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMP) END END) IS NULL THEN 'uploaded_at|BAD_VALUE'
            WHEN roster_record_id = '' THEN 'roster_record_id|EMPTY_KEY'
        END AS error
    FROM customer_roster_upload_records
),
files AS (
    SELECT 'vob_files' AS feed, 1 AS feed_order, file_name,
        count(DISTINCT row_number) AS record_count,
        min(CASE WHEN error IS NOT NULL THEN row_number END) AS first_error_row
    FROM vob_files_checked
    GROUP BY file_name
    UNION ALL
    SELECT 'billing_exports' AS feed, 2 AS feed_order, file_name,
        count(DISTINCT row_number) AS record_count,
        min(CASE WHEN error IS NOT NULL THEN row_number END) AS first_error_row
    FROM billing_exports_checked
    GROUP BY file_name
    UNION ALL
    SELECT 'customer_roster_upload' AS feed, 3 AS feed_order, file_name,
        count(DISTINCT row_number) AS record_count,
        min(CASE WHEN error IS NOT NULL THEN row_number END) AS first_error_row
    FROM customer_roster_upload_checked
    GROUP BY file_name
),
stop AS (
    SELECT min(CAST(feed_order AS BIGINT) * 1000000000 + rank_in_feed) AS first_failed
    FROM (SELECT *, row_number() OVER (PARTITION BY feed_order ORDER BY file_name) AS rank_in_feed FROM files)
    WHERE first_error_row IS NOT NULL
),
ranked AS (
    SELECT files.*, CAST(feed_order AS BIGINT) * 1000000000 + row_number() OVER (PARTITION BY feed_order ORDER BY file_name) AS position
    FROM files
),
outcomes AS (
    SELECT
        feed,
        file_name,
        CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS attempt,
        CASE WHEN stop.first_failed IS NULL OR position < stop.first_failed THEN 'LOADED' ELSE 'FAILED' END AS status,
        CAST(CASE WHEN stop.first_failed IS NULL OR position < stop.first_failed THEN record_count END AS BIGINT) AS record_count
    FROM ranked, stop
    WHERE stop.first_failed IS NULL OR position <= stop.first_failed
),
loaded AS (
    SELECT r.*
    FROM billing_exports_records r
    JOIN outcomes o ON o.feed = 'billing_exports' AND o.status = 'LOADED' AND o.file_name = r.file_name
),
latest AS (
    SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY file_name DESC, row_number DESC) AS arrival
    FROM loaded
)
SELECT
        export_id,
        CASE WHEN patient_id = '' THEN NULL ELSE patient_id END AS patient_id,
        CASE WHEN customer_id = '' THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN patient_month = '' THEN NULL ELSE CASE WHEN regexp_full_match(patient_month, '^(\d{4}-\d{2}-\d{2}|\d{8})$') THEN TRY_CAST(regexp_replace(patient_month, '^(\d{4})(\d{2})(\d{2})$', '\1-\2-\3') AS DATE) END END AS patient_month,
        CASE WHEN program = '' THEN NULL ELSE program END AS program,
        CASE WHEN billable_candidate = '' THEN NULL ELSE CASE lower(regexp_replace(billable_candidate, '^\s+|\s+$', '', 'g')) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END END AS billable_candidate,
        CASE WHEN amount = '' THEN NULL ELSE CASE WHEN regexp_full_match(amount, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(amount) AS DECIMAL(12,2)) END END AS amount,
        CASE WHEN currency = '' THEN NULL ELSE CASE WHEN length(rtrim(currency, ' ')) <= 3 THEN rtrim(currency, ' ') END END AS currency,
        CASE WHEN exported_at = '' THEN NULL ELSE CASE WHEN regexp_full_match(exported_at, '^(\d{4}-\d{2}-\d{2}|\d{8})([T ](\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?|\d{4}(\d{2}([.,]\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2})?)?)?$') THEN CASE WHEN regexp_matches(exported_at, '[T ].*(Z|[+-]\d{2}(:?\d{2})?)$') THEN TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(exported_at, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' ELSE TRY_CAST(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(exported_at, '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3'), '^(.{10}[T ])(\d{2})(\d{2})(\d{2})', '\1\2:\3:\4'), '^(.{10}[T ])(\d{2})(\d{2})($|[^\d:].*$)', '\1\2:\3\4'), ',(\d)', '.\1'), '^(.{10}[T ]\d{2})($|[Z+-].*$)', '\1:00\2') AS TIMESTAMP) END END END AS exported_at,
        file_name AS source_file_name,
        CAST(row_number AS INTEGER) AS source_row_number
FROM latest
WHERE arrival = 1
),
staged AS (
    SELECT
        export_id,
        patient_id,
        customer_id,
        patient_month,
        NULLIF(trim(program, ' '), '') AS program_code,
        billable_candidate,
        amount,
        upper(NULLIF(trim(currency, ' '), '')) AS currency,
        exported_at,
        source_file_name,
        source_row_number
    FROM exports
)
SELECT
    patient_id,
    program_code,
    patient_month,
    max(customer_id) AS customer_id,
    CAST(count(*) AS BIGINT) AS billing_export_count,
    bool_or(billable_candidate) AS source_billable_candidate,
    CAST(sum(amount) AS DECIMAL(22,2)) AS billing_amount,
    max(currency) AS currency
FROM staged
GROUP BY patient_id, program_code, patient_month
