"""Reading inputs and writing tables, reports and models."""
