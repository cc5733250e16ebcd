"""Analyses of sales, buyers, deliveries and reviews, built on the silver tables."""
