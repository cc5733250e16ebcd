"""Gold layer: business-facing summaries, KPIs and exports."""
