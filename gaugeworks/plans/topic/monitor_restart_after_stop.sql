-- uses: monitor_telemetry_stream
SELECT target, sensor, "timestamp", temp, avg, count FROM monitor_telemetry_stream
