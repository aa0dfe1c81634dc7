"""Statistical models of retention, demand and the return on spend."""
