"""Ready-to-run jobs.  Each takes a session and the folder holding the landing tables and
returns the job's result DataFrame (jobs that maintain tables also write them)."""
