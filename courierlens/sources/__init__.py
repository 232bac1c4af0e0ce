"""Sources and sinks: landed tables, broker messages and file exports."""
