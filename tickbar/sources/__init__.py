"""Sources and sinks: typed table reads, the bar topic, and table writes."""
