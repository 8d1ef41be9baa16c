-- Each device's latest reading: greatest event time, then record time, partition, offset.
WITH src AS (
  SELECT timezone('UTC', timestamp) AS record_time, partition, "offset",
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT *, try(decode(value)) AS t FROM vehicle_records)
), decoded AS (
  SELECT record_time, partition, "offset",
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
  FROM src
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY deviceId
                               ORDER BY ts DESC, record_time DESC, partition DESC, "offset" DESC) AS rn
  FROM decoded WHERE deviceId IS NOT NULL AND ts IS NOT NULL
)
SELECT deviceId, ts AS timestamp, latitude, longitude, speed, direction FROM ranked WHERE rn = 1
