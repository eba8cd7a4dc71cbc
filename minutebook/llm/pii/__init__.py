"""PII detection and redaction using only Spark's built-in functions, so no Python runs on the executors.

``candidates`` generates possibly overlapping spans, ``features`` extracts their format and context features,
``boosting`` fits trees and compiles them to SQL, ``examples`` supplies default training data, and ``detector`` combines
these into a pipeline.
"""
