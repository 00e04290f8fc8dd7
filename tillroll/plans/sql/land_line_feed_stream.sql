SELECT * EXCLUDE (received_at), received_at::DATE::VARCHAR AS received_date FROM timely_lines
