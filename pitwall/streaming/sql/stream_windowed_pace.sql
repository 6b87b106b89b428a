SELECT to_timestamp(epoch_us(event_timestamp) // 60000000 * 60) AS window_start, race_year, race_round, session,
       count(*) FILTER (NOT late) AS laps, avg(lap_time_ms) FILTER (NOT late) AS avg_lap_time_ms,
       min(lap_time_ms) FILTER (NOT late) AS fastest_lap_ms, count(*) FILTER (late) AS late_laps
FROM (SELECT *, (bronze_written_at > event_timestamp + INTERVAL 10 MINUTE) IS TRUE AS late FROM lap_times) GROUP BY ALL
