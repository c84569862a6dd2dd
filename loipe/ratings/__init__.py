"""Ratings that compare athletes across races and eras, computed by iterating over all starts."""
