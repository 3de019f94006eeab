"""End-to-end jobs. Each query function takes a session and a folder of raw tables
and returns a lazy DataFrame; intermediate stages are written to the table store."""
