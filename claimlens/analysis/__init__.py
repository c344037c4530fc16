"""Analyses of the staged fact tables that supplement the quarterly marts.

Duplicate rows are counted unless a job states otherwise, and only z-scores are rounded.
"""
