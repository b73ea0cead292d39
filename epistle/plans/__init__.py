"""Jobs that load tables from a folder and run operators, and the composite reports."""
