"""Sources and sinks: stored tables, JSON-lines landing folders and their writers."""
