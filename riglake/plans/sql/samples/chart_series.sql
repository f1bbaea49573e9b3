SELECT * EXCLUDE (time_seconds) FROM chart_values
