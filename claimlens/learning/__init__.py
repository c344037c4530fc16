"""Models trained on the staged fact tables.

Each model first aggregates the facts into a table bounded by dimension cardinality, and iterates
only over that table.
"""
