"""Input table readers and atomic output writers, so that an interrupted job never publishes partial results."""
