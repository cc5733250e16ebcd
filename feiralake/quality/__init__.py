"""Data quality: bronze profiling, validation rules, and silver dropped-row and fan-out audits."""
