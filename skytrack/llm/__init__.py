"""Preparation of language-model training text: filters, near-duplicate removal, tokens, shards and chat examples."""
