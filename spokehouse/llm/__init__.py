"""Text preprocessing for LLM training: extraction, filtering, deduplication, decontamination and tokenization.

Each operator selects only the input columns it needs, so other columns never collide with its internal ones. Operators
that return one row per input row accept `carry`, the names of additional passthrough columns. Nothing else in the
library imports this package.
"""
