"""DataFrame-to-DataFrame transformations. Paths, reads and writes are handled by the jobs."""
