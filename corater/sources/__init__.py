"""Reading tables and raw lines; writing stage tables and text outputs."""
