-- City weather per UTC hour, decoding weather values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM weather_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN json_type(j, '$.temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.temperature') AS DOUBLE) END AS temperature,
    CASE WHEN json_type(j, '$.precipitation') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.precipitation') AS DOUBLE) END AS precipitation,
    CASE WHEN json_type(j, '$.humidity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.humidity') AS INTEGER) END AS humidity,
    CASE WHEN json_type(j, '$.airQualityIndex') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.airQualityIndex') AS DOUBLE) END AS airQualityIndex
  FROM src
)
SELECT date_trunc('hour', ts) AS hour, count(*) AS readings, avg(temperature) AS avg_temperature,
       max(precipitation) AS max_precipitation, avg(humidity) AS avg_humidity,
       avg(airQualityIndex) AS avg_air_quality, count(DISTINCT deviceId) AS devices
FROM decoded WHERE ts IS NOT NULL
GROUP BY date_trunc('hour', ts)
