"""Column expressions: label cleaning, text parsing, probability transforms and pick rules.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and work unchanged on streaming DataFrames.
"""
