"""Column expressions: trimming and splitting, strict integers, hosts and days."""
