"""Warehouse-level orchestration of pipeline runs, derived tables, merges and predictions."""
