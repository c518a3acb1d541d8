"""End-to-end jobs.  Each takes a Spark session and a table folder."""
