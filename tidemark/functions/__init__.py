"""Column expressions: record parsing, text formatting and time arithmetic."""
