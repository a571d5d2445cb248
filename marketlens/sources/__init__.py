"""Sources and sinks: landed tables, message topics and checked appends."""
