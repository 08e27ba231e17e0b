"""Job storage: scratch tables for a single run and tables that persist across runs."""
