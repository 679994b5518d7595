"""Writers of the job's outputs."""
