"""Sources and sinks: tables, topics, the data lake, CSV exports and databases."""
