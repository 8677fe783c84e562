"""Sources and sinks: topics, files, warehouse tables, relational tables, schema registry."""
