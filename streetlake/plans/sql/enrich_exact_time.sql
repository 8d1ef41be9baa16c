-- Vehicle readings with the weather and emergency events of exactly the same event time, devices mixed.
WITH vsrc AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM vehicle_records)
), wsrc AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM weather_records)
), esrc AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM emergency_records)
), v AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN TRY_CAST(trim(split_part(replace(replace(
         json_extract_string(j, '$.location'), '(', ''), ')', ''), ',', 1), ' ') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN TRY_CAST(trim(split_part(replace(replace(
         json_extract_string(j, '$.location'), '(', ''), ')', ''), ',', 2), ' ') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.speed') AS DOUBLE) END AS speed,
    CASE json_type(j, '$.direction') WHEN 'VARCHAR' THEN json_extract_string(j, '$.direction')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.direction') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.direction') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.direction') AS VARCHAR) END AS direction
  FROM vsrc
), w AS (
  SELECT
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN json_type(j, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.temperature') AS DOUBLE) END AS temperature,
    CASE json_type(j, '$.weatherCondition') WHEN 'VARCHAR' THEN json_extract_string(j, '$.weatherCondition')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.weatherCondition') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.weatherCondition') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.weatherCondition') AS VARCHAR) END AS weatherCondition
  FROM wsrc
), e AS (
  SELECT
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE json_type(j, '$.type') WHEN 'VARCHAR' THEN json_extract_string(j, '$.type')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.type') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.type') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.type') AS VARCHAR) END AS type,
    CASE json_type(j, '$.status') WHEN 'VARCHAR' THEN json_extract_string(j, '$.status')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.status') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.status') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.status') AS VARCHAR) END AS status
  FROM esrc
)
SELECT v.deviceId, v.ts AS timestamp, v.latitude, v.longitude, v.speed, v.direction,
       w.temperature, w.weatherCondition, e.type AS emergency, e.status AS emergencyStatus
FROM v JOIN w ON v.ts = w.ts JOIN e ON v.ts = e.ts
