"""Text corpus preprocessing for language model training.

Operators take DataFrames, read only the columns they specify, and return their own output columns,
so extra input columns cannot cause name collisions. Null text is treated as empty, texts are never
truncated, and empty input gives empty output.
"""
