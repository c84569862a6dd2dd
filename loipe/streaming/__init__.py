"""Structured Streaming jobs that update warehouse tables as responses arrive.

Responses can arrive months late or more than once, and none may be lost. The jobs therefore use no
watermarks; each merges micro-batches into its tables idempotently and regardless of arrival order.
"""
