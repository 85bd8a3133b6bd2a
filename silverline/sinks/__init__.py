"""Writers: files, catalog tables and tables kept as changes per delivery."""
