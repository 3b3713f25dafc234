"""Reading and writing: input tables, CSV files, databases, topics and the warehouse."""
