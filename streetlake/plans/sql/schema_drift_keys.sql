-- Top-level JSON keys a feed does not declare, per topic, with record counts and record-time range.
WITH declared(topic, key_name) AS (
  SELECT 'vehicle_data', unnest(['id', 'deviceId', 'timestamp', 'location', 'speed', 'direction', 'make', 'model', 'year', 'fuelType'])
  UNION ALL SELECT 'gsp_data', unnest(['id', 'deviceId', 'timestamp', 'speed', 'direction', 'vehicleType'])
  UNION ALL SELECT 'traffic_data', unnest(['id', 'deviceId', 'cameraId', 'location', 'timestamp', 'snapshot'])
  UNION ALL SELECT 'weather_data', unnest(['id', 'deviceId', 'location', 'timestamp', 'temperature', 'weatherCondition', 'precipitation', 'windSpeed', 'humidity', 'airQualityIndex'])
  UNION ALL SELECT 'emergency_data', unnest(['id', 'deviceId', 'incidentId', 'type', 'timestamp', 'location', 'status', 'description'])
), recs AS (
  SELECT topic, timestamp, try(decode(value)) AS t FROM vehicle_records
  UNION ALL SELECT topic, timestamp, try(decode(value)) FROM gps_records
  UNION ALL SELECT topic, timestamp, try(decode(value)) FROM traffic_records
  UNION ALL SELECT topic, timestamp, try(decode(value)) FROM weather_records
  UNION ALL SELECT topic, timestamp, try(decode(value)) FROM emergency_records
), keyed AS (
  SELECT topic, timezone('UTC', timestamp) AS record_time, unnest(list_distinct(json_keys(t))) AS key_name
  FROM recs WHERE json_valid(t) AND json_type(t) = 'OBJECT'
)
SELECT k.topic, k.key_name, count(*) AS records, min(record_time) AS first_record_time,
       max(record_time) AS last_record_time
FROM keyed k ANTI JOIN declared d ON k.topic = d.topic AND k.key_name = d.key_name
GROUP BY k.topic, k.key_name
