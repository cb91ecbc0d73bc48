"""Sources and sinks: input tables, keyed logs, the fallback store and output tables."""
