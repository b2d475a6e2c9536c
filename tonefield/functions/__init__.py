"""Column functions shared by all jobs."""
