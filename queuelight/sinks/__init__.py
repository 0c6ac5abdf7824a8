"""Writers for published tables and for tables persisted between runs."""
