SELECT count, ts_ms,
       CASE WHEN contains(message, '>>>')
            THEN regexp_replace(substr(message, strpos(message, '>>>') + 3), '^\s+|\s+$', '', 'g')
            ELSE message END AS body,
       contains(message, '>>>') AS stripped
FROM click_messages
