"""Intent detection and dataset resolution for conversations with the analysis assistant."""
