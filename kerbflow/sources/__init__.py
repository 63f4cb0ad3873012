"""Sources and sinks: topics, stored tables, the data lake, its catalog and the warehouse."""
