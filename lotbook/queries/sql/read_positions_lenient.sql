SELECT * EXCLUDE (line_no) FROM ${sheet_lots}
