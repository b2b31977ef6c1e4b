"""Reading and writing files, databases and stored tables."""
