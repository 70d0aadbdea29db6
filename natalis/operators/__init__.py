"""Generic relational operators over DataFrames.

They know nothing about first names: columns, filters and constants are
arguments.  Each returns a lazy DataFrame.
"""
