"""Column expressions: parsing, time, text and sentiment helpers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run unchanged in batch and streaming plans.
"""
