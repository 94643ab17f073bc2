"""Writers: the per-export report tables and the sprint history table."""
