"""Column expressions for text, strict JSON, URLs, keywords, templates and HTML."""
