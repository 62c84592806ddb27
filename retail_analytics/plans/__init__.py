"""Named reports over a table location, and the jobs that write marts."""
