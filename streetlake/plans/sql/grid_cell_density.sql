-- Readings, devices and average speed per 0.01-degree cell, decoding vehicle values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM vehicle_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN TRY_CAST(trim(split_part(replace(replace(
         json_extract_string(j, '$.location'), '(', ''), ')', ''), ',', 1), ' ') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.location') = 'VARCHAR' THEN TRY_CAST(trim(split_part(replace(replace(
         json_extract_string(j, '$.location'), '(', ''), ')', ''), ',', 2), ' ') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.speed') AS DOUBLE) END AS speed
  FROM src
)
SELECT CAST(floor(latitude * 100.0) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100.0) AS BIGINT) AS lon_cell,
       count(*) AS readings, count(DISTINCT deviceId) AS devices, avg(speed) AS avg_speed
FROM decoded
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
GROUP BY 1, 2
