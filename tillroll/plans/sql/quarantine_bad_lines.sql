SELECT source_table, file_name, line_no, raw_text, verdict AS reason
FROM delivered
WHERE verdict NOT IN ('accepted', 'skipped')
