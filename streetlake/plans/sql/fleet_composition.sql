-- Devices and readings per make, model, year and fuel type, decoding vehicle values in DuckDB.
WITH src AS (
  SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM (SELECT try(decode(value)) AS t FROM vehicle_records)
), decoded AS (
  SELECT
    CASE json_type(j, '$.deviceId') WHEN 'VARCHAR' THEN json_extract_string(j, '$.deviceId')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.deviceId') AS VARCHAR) END AS deviceId,
    CASE json_type(j, '$.make') WHEN 'VARCHAR' THEN json_extract_string(j, '$.make')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.make') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.make') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.make') AS VARCHAR) END AS make,
    CASE json_type(j, '$.model') WHEN 'VARCHAR' THEN json_extract_string(j, '$.model')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.model') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.model') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.model') AS VARCHAR) END AS model,
    CASE WHEN json_type(j, '$.year') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.year') AS INTEGER) END AS year,
    CASE json_type(j, '$.fuelType') WHEN 'VARCHAR' THEN json_extract_string(j, '$.fuelType')
         WHEN 'UBIGINT' THEN CAST(json_extract(j, '$.fuelType') AS VARCHAR)
         WHEN 'BIGINT' THEN CAST(json_extract(j, '$.fuelType') AS VARCHAR)
         WHEN 'DOUBLE' THEN CAST(json_extract(j, '$.fuelType') AS VARCHAR) END AS fuelType
  FROM src
)
SELECT make, model, year, fuelType, count(DISTINCT deviceId) AS devices, count(*) AS readings
FROM decoded GROUP BY make, model, year, fuelType
