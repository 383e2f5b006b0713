"""Sources and sinks: input tables, landed vendor files, the versioned table store, the lake."""
