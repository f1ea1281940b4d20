"""Household ledger analytics on Spark DataFrames.

Import card and bank statements into one deduplicated ledger, categorize
transactions by rule, compare each month with history and budgets, find
unusual expenses, spread costs over months, apply queued edits and
allocate monthly surplus to savings goals, for many households at once.
"""

__version__ = "0.1.0"
