"""Operators that clean, deduplicate, score, mix, shard and tokenize training text."""
