"""Data sources and sinks: input tables, CSV folders, the output store and the experiment log."""
