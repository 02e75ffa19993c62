"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

`sets` converts texts to ranked shingle sets, `join` finds similar pairs of sets, and `groups`
provides the public operators.
"""
