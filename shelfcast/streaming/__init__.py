"""Structured Streaming jobs that update tables incrementally.

Invoices are counted no matter how late they arrive, so a watermark could never evict state. Any
state that grows with the data is therefore stored in the output tables rather than in executor memory.
"""
