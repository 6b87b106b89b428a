-- uses: durations = duration_values(bronze_laps)
SELECT duration_text, form, duration_ms, uses FROM durations
