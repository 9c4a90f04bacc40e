"""Distributed training of per-symbol models, or of a single pooled model across all symbols."""
