-- The ride events that a count per 10 seconds drops if it runs every six hours and allows 100 seconds of delay.
WITH timed AS (
    SELECT
        seq, ride_id, if(is_start, start_time, end_time) AS event_time,
        floor(epoch_us(event_time) / 10e6)::BIGINT * 10 AS window_s,
        floor(epoch_us(received_at) / 21600e6)::BIGINT * 21600 AS batch_s,
        epoch_us(least(event_time, received_at)) AS progress_us
    FROM ride_events
),
judged AS (
    SELECT *, max(progress_us) OVER earlier_batches - 100000000 AS watermark_us
    FROM timed
    WINDOW earlier_batches AS (ORDER BY batch_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    seq, ride_id, event_time, to_timestamp(window_s) AS window_start, to_timestamp(batch_s) AS batch_start,
    make_timestamptz(watermark_us) AS watermark
FROM judged
WHERE (window_s + 10) * 1000000 <= watermark_us
