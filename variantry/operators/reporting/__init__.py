"""Render analysis results as tables, charts, narratives, Markdown and JSON."""
