-- Stored rows, distinct times, exact repeats and corrected times per meter in the head-end feed.
SELECT r.meter_id, r.stored_rows, r.distinct_times, r.stored_rows - r.deliveries AS repeated_rows,
    coalesce(c.corrected_times, 0)::BIGINT AS corrected_times
FROM (
    SELECT meter_id, count(*)::BIGINT AS stored_rows, count(DISTINCT reading_ts)::BIGINT AS distinct_times,
        count(DISTINCT (reading_ts, received_at))::BIGINT AS deliveries
    FROM meter_readings GROUP BY meter_id
) r
LEFT JOIN (
    SELECT meter_id, count(*) AS corrected_times
    FROM (SELECT meter_id, reading_ts FROM meter_readings GROUP BY meter_id, reading_ts
          HAVING count(DISTINCT received_at) >= 2)
    GROUP BY meter_id
) c USING (meter_id)
