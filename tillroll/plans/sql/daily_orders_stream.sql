SELECT day::VARCHAR AS date_id, count(*) AS orders
FROM header_messages
WHERE received_at::DATE - day IN (0, 1)
GROUP BY day
