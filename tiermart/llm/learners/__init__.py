"""NumPy implementations of the small models that the operators fit and then apply in Spark tasks."""
