"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them."""
