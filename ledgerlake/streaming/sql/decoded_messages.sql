WITH texts AS (SELECT *, try(decode(payload)) AS body FROM tx_messages),
objects AS (SELECT *, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS doc FROM texts)
SELECT msg_partition, msg_offset, arrived_at, payload, doc IS NOT NULL AS readable,
       if(json_type(doc, '$.tx_id') IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> '$.tx_id' AS BIGINT), NULL) AS tx_id,
       if(json_type(doc, '$.account_id') IN ('BIGINT', 'UBIGINT'), TRY_CAST(doc ->> '$.account_id' AS BIGINT), NULL)
           AS account_id,
       if(json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(doc ->> '$.amount' AS DOUBLE), NULL)
           AS amount,
       doc ->> '$.tx_type' AS tx_type, doc ->> '$.merchant' AS merchant, doc ->> '$.status' AS status,
       doc ->> '$.ts' AS ts,
       TRY_CAST(regexp_extract(
           doc ->> '$.ts', '^\s*(?:0000.*|(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?))\s*$', 1
       ) AS TIMESTAMP) AS event_time
FROM objects
