"""Structured Streaming jobs.

Market data corrections can arrive weeks later and late rows must never be dropped, so a watermark
could never evict state. These jobs therefore keep their state in warehouse tables rather than in a
state store, and merge each micro-batch into only the affected part of a table.
"""
