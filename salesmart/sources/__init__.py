"""Reading and writing: bronze extracts, landed snapshots, the warehouse, archives, JDBC."""
