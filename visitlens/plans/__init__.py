"""Reports and jobs composed from the operators, each also runnable over a folder of tables."""
