"""Operators that prepare training text for language models: cleaning, duplicates, screening, mixing and sharding."""
