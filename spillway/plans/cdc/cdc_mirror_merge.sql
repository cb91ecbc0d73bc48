SELECT * FROM live_rows
