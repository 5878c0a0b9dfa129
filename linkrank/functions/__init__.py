"""Column expressions for text formats, URLs and timestamps."""
