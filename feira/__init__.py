"""Retail-sales curation and analytics on Spark.

Reads dirty sales exports, standardises and deduplicates them, recomputes the
money columns, routes each sale to a clean, flagged or rejected table, and
serves the sales, product, channel and supplier-loss views and dashboard
datasets built on the curated history.
"""
