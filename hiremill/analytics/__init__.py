"""DataFrame analytics on the job market and the data collection process."""
