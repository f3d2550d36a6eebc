"""Composed plans: the whole warehouse, its publishing, runnable jobs and the declared check suite."""
