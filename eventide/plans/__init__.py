"""Complete jobs.  Each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns its result as a DataFrame."""
