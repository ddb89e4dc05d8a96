SELECT count, ts_ms, message, strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d--%H') AS bucket
FROM click_messages
