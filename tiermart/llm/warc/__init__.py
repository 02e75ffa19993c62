"""Web archives (WARC) compressed with a Zstandard dictionary.

`records` defines the record format, `frames` the file format, and `archives` the Spark jobs.
"""
