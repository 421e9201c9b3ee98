"""Structured Streaming jobs over the receipt feed.

Results are independent of micro-batch boundaries, arrival order, redeliveries
and restarts.
"""
