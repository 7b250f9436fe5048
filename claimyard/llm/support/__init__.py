"""Shared utilities for corpus operators: Arrow batches, tokenisation and bounded state."""
