-- Every non-null value of every feed document, converted in each of the ways that a staging column may ask for.
SELECT source, doc_id, extracted_at, field,
       CASE WHEN kind = 'VARCHAR' THEN nullif(spelling, '') END AS as_id,
       CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN spelling END AS as_text,
       CASE WHEN kind = 'BOOLEAN' THEN (spelling = 'true')::DOUBLE
            WHEN is_decimal AND isfinite(TRY_CAST(word AS DOUBLE)) THEN TRY_CAST(word AS DOUBLE) END AS as_double,
       CASE WHEN kind <> 'VARCHAR' OR regexp_full_match(word, '[+-]?\d+')
            THEN TRY_CAST(trunc(as_double) AS INTEGER) END AS as_int,
       CASE WHEN is_decimal THEN TRY_CAST(word AS DECIMAL(12, 4)) END AS as_money,
       CASE WHEN kind NOT IN ('BOOLEAN', 'VARCHAR') THEN NULL WHEN word IN ('true', '1', 'yes', 'y') THEN true
            WHEN word IN ('false', '0', 'no', 'n') THEN false END AS as_flag,
       CASE WHEN is_dated THEN TRY_CAST(spelling[:10] AS DATE) END AS as_day,
       CASE WHEN NOT is_dated THEN NULL
            WHEN regexp_matches(spelling, '[T ].*(Z|[+-][\d:]+)$') THEN TRY_CAST(spelling AS TIMESTAMPTZ)
            ELSE TRY_CAST(spelling AS TIMESTAMP) AT TIME ZONE 'UTC' END AS as_time
FROM (
    SELECT source, doc_id, extracted_at, replace(node.fullkey[3:], '"', '') AS field, node.type AS kind,
           node.atom ->> '$' AS spelling,
           lower(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS word,
           regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?') AS is_decimal,
           regexp_matches(spelling, '^\d{4}-\d\d-\d\d') AS is_dated
    FROM feed_documents, json_tree(doc) AS node
    WHERE node.type <> 'NULL'
)
