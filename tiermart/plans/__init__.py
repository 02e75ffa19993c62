"""The batch jobs that move data from the sources through Bronze and Silver to Gold."""
