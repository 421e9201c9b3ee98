"""Generic DataFrame operators with no receipt-specific logic.

All are designed for skewed data, where a single key may account for a third of the rows.
"""
