-- Snapshots, vehicles, real images and image characters per camera and UTC hour, decoding traffic values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM traffic_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE json_type(j, '$.cameraId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.cameraId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.cameraId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.cameraId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.cameraId') AS VARCHAR) END AS cameraId,
    CASE json_type(j, '$.snapshot') WHEN 'VARCHAR' THEN json_extract_string(j, '$.snapshot')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.snapshot') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.snapshot') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.snapshot') AS VARCHAR) END AS snapshot,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN try_strptime(json_extract_string(j, '$.timestamp'), ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS ts
  FROM src
)
SELECT cameraId, date_trunc('hour', ts) AS hour, count(*) AS snapshots, count(DISTINCT deviceId) AS vehicles,
       count(*) FILTER (WHERE starts_with(snapshot, 'data:image/') AND length(snapshot) > 30) AS with_image,
       CAST(sum(coalesce(length(snapshot), 0)) AS BIGINT) AS snapshot_chars
FROM decoded WHERE cameraId IS NOT NULL AND ts IS NOT NULL
GROUP BY cameraId, date_trunc('hour', ts)
