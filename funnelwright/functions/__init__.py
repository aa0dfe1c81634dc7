"""Column expressions shared by all jobs: strict parsing, safe division and date arithmetic."""
