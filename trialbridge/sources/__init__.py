"""Sources: landed result pages, landed tables and CSV files at the edges."""
