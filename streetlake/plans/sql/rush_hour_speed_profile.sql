-- Fleet speed by UTC hour of day, decoding vehicle values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM vehicle_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN json_type(j, '$.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.speed') AS DOUBLE) END AS speed
  FROM src
)
SELECT CAST(hour(ts) AS INTEGER) AS hour_of_day, count(*) AS readings, avg(speed) AS avg_speed,
       count(DISTINCT deviceId) AS devices
FROM decoded WHERE ts IS NOT NULL AND speed IS NOT NULL
GROUP BY hour(ts)
