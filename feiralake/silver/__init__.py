"""Silver layer: cleaned and joined tables, and the jobs that refresh them."""
