"""Detect and redact personally identifiable information (PII).

`certain` detects PII by format alone, `candidates` generates other possible spans and extracts
their features, `examples` builds synthetic training data, and `detector` classifies the candidates.
"""
