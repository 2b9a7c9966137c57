"""Sources and sinks: source tables, files, the landing zone and databases."""
