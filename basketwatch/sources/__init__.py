"""Input readers, and the output tables and reports written by the jobs."""
