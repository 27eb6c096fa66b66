"""DataFrame-to-DataFrame operators of the feed's batch jobs."""
