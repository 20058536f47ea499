"""Column expressions for raw JSON, CSV, text and coordinates."""
