-- Each ride event's place in event-time order.
WITH timed AS (
    SELECT *, if(is_start, start_time, end_time) AS event_time FROM ride_events
)
SELECT row_number() OVER (ORDER BY event_time, is_start DESC, ride_id, seq) AS place, seq, ride_id, is_start, event_time
FROM timed
