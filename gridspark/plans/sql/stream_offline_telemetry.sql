{check_offline_telemetry}
