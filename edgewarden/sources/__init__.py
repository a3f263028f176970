"""Sources and sinks: input tables, stored graphs, versioned outputs and generated graphs."""
