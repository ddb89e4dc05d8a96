SELECT count, ts_ms, message FROM click_messages
