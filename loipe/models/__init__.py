"""Typed bronze tables and marts derived from the string-typed source tables."""
