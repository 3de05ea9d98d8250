"""Sources and sinks: staged tables, object listings, archives, pages and table writes."""
