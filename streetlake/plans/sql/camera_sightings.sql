-- Traffic snapshots joined to the vehicle reading of the same device and instant.
WITH tsrc AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM traffic_records)
),
vsrc AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM vehicle_records)
),
c AS (
  SELECT
    CASE json_type(j, '$.cameraId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.cameraId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.cameraId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.cameraId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.cameraId') AS VARCHAR) END AS cameraId,
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN TRY_CAST(trim(split_part(replace(replace(
         json_extract_string(j, '$.location'), '(', ''), ')', ''), ',', 1), ' ') AS DOUBLE) END AS camera_latitude,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN TRY_CAST(trim(split_part(replace(replace(
         json_extract_string(j, '$.location'), '(', ''), ')', ''), ',', 2), ' ') AS DOUBLE) END AS camera_longitude
  FROM tsrc
), v AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN json_type(j, '$.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.speed') AS DOUBLE) END AS speed,
    CASE json_type(j, '$.make') WHEN 'VARCHAR' THEN json_extract_string(j, '$.make')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.make') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.make') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.make') AS VARCHAR) END AS make,
    CASE json_type(j, '$.model') WHEN 'VARCHAR' THEN json_extract_string(j, '$.model')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.model') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.model') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.model') AS VARCHAR) END AS model,
    CASE json_type(j, '$.fuelType') WHEN 'VARCHAR' THEN json_extract_string(j, '$.fuelType')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.fuelType') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.fuelType') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.fuelType') AS VARCHAR) END AS fuelType
  FROM vsrc
)
SELECT c.cameraId, c.deviceId, c.ts AS timestamp, c.camera_latitude, c.camera_longitude,
       v.speed, v.make, v.model, v.fuelType
FROM c JOIN v ON c.deviceId = v.deviceId AND c.ts = v.ts
