"""Bronze layer: source files ingested into typed, append-only tables, with no cleaning applied."""
