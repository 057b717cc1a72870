"""Column expressions: strict parsing of raw fields, epoch-window arithmetic, scoring."""
