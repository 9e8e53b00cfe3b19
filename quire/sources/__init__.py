"""Sources and sinks: corpus tables, book folders, line folders and word-count files."""
