SELECT * FROM delivered_lines
