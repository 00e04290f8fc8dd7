SELECT * FROM delivered_headers
