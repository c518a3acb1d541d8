"""Operators that clean, compare and encode text for training data.

Every operator takes and returns DataFrames.  Python inside tasks works on whole
Arrow batches with NumPy; Spark splits, shuffles and stores the data.
"""
