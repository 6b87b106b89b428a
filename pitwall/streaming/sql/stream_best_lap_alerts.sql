SELECT record_id, race_year, race_round, session, driver, lap_number, event_timestamp, lap_time_ms,
       min(lap_time_ms) OVER (
           PARTITION BY race_year, race_round, session ORDER BY event_timestamp, record_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_best_ms
FROM lap_times WHERE lap_time_ms >= 30000 QUALIFY (lap_time_ms < previous_best_ms) IS NOT FALSE
