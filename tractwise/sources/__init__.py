"""Data sources and sinks: landed files, text formats and warehouse tables."""
