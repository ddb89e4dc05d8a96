"""Batch jobs over the shop and ad tables; each takes (spark, root)."""
