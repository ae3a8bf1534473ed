"""Reading tables, text files and raw bodies; writing text folders, staged tables and batch outputs."""
