"""DataFrame-to-DataFrame operators of the post sentiment jobs."""
