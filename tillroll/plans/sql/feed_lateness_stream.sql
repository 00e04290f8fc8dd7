SELECT received_at::DATE::VARCHAR AS received_date, location_id, count(*) AS messages,
       count(*) FILTER (delay_us > 86400000000) AS late_messages,
       count(*) FILTER (delay_us < 0) AS early_messages, max(delay_us) AS max_delay_us
FROM header_messages
GROUP BY ALL
