"""Reading and writing: the warehouse folder, CSV files and versioned published tables."""
