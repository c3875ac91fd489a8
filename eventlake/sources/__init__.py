"""Sources and sinks: lake tables, the topic, the schema registry, serving stores, synthetic load."""
