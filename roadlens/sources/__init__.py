"""Data sources and sinks: input tables, the four web APIs and the warehouse."""
