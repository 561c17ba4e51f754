"""Text, chat and embedding preprocessing for LLM training. See README.md in this package for a guide."""
