"""Reports and the named jobs that run them over a folder of raw tables."""
