"""Sources and sinks: the input tables, the inbox, lookup files, named files and stored tables."""
