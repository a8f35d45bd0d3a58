-- The timely events after which a taxi was silent for more than an hour.
WITH timely AS (
    SELECT taxi_id, epoch(if(is_start, start_time, end_time))::BIGINT AS event_s, bool_and(is_start) AS occupied
    FROM ride_events
    WHERE event_s >= floor(epoch_us(received_at) / 100e6) * 100 - 100
    GROUP BY ALL
)
SELECT
    taxi_id, to_timestamp(event_s) AS last_event,
    to_timestamp(floor((event_s + 3700) / 100) * 100 + 100) AS alert_at, occupied
FROM timely
QUALIFY coalesce(lead(event_s) OVER (PARTITION BY taxi_id ORDER BY event_s) > event_s + 3600, true)
