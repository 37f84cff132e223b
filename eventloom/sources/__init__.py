"""Sources and sinks: the raw table, history files, API pages, text files."""
