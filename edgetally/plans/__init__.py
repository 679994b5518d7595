"""Jobs: operators composed over the job's inputs, and the runs that write."""
