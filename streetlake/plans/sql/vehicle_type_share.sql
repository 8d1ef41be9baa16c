-- Devices, readings and share of all GPS readings per vehicle type, decoding gps values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM gps_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE json_type(j, '$.vehicleType') WHEN 'VARCHAR' THEN json_extract_string(j, '$.vehicleType')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.vehicleType') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.vehicleType') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.vehicleType') AS VARCHAR) END AS vehicleType
  FROM src
)
SELECT vehicleType, count(DISTINCT deviceId) AS devices, count(*) AS readings,
       count(*) / (SELECT count(*) FROM gps_records) AS share
FROM decoded GROUP BY vehicleType
