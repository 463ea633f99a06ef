"""Readers with declared schemas, and the preambles every job applies to raw input."""
