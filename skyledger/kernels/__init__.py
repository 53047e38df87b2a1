"""NumPy routines for steps that can't be expressed in SQL. Spark calls each on a single series or bounded block."""
