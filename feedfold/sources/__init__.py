"""Sources and sinks: landed tables, files, document collections and table stores."""
