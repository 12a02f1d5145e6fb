"""Jobs over stored tables: each takes a session and the folder holding the
service's tables and returns the job's result as a DataFrame."""
