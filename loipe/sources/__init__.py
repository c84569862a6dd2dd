"""Data sources and sinks: feed responses, archive files and stored tables."""
