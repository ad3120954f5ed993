"""Structured Streaming variants of the loaders, budgets and counters."""
