"""LLM training data preparation: filtering, deduplication, decontamination and sequence packing.

Nothing else in the library depends on this package.
"""
