"""Column expressions shared by every job: time conversion, the heat rule,
the tie-break that picks one row per key, and document parsing."""
