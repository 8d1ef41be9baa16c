-- Events, devices and incidents per UTC day, type and status, decoding emergency values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM emergency_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE json_type(j, '$.incidentId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.incidentId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.incidentId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.incidentId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.incidentId') AS VARCHAR) END AS incidentId,
    CASE json_type(j, '$.type') WHEN 'VARCHAR' THEN json_extract_string(j, '$.type')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.type') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.type') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.type') AS VARCHAR) END AS type,
    CASE json_type(j, '$.status') WHEN 'VARCHAR' THEN json_extract_string(j, '$.status')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.status') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.status') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.status') AS VARCHAR) END AS status,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts
  FROM src
)
SELECT CAST(ts AS DATE) AS day, type, status, count(*) AS events, count(DISTINCT deviceId) AS devices,
       count(DISTINCT incidentId) AS incidents
FROM decoded WHERE ts IS NOT NULL
GROUP BY CAST(ts AS DATE), type, status
