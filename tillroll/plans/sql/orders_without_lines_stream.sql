SELECT message_id, sent_at, order_number, location_id, date_id
FROM timely_headers
WHERE message_id NOT IN (SELECT header_message_id FROM matched_messages)
