"""Sources and sinks: landed files, message topics and raw feed lines."""
