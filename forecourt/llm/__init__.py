"""Text preprocessing operators for LLM training. Nothing else in the library depends on them."""
