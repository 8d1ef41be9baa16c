-- The ten devices with most vehicle readings and their share, decoding vehicle values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM vehicle_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId
  FROM src
), counts AS (
  SELECT deviceId, count(*) AS readings FROM decoded WHERE deviceId IS NOT NULL GROUP BY deviceId
)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, deviceId ASC) AS INTEGER) AS rank, deviceId, readings,
       readings / (SELECT sum(readings) FROM counts) AS share
FROM counts ORDER BY readings DESC, deviceId ASC LIMIT 10
