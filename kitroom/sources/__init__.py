"""Sources and sinks: input tables, delivered files and the stored registry."""
