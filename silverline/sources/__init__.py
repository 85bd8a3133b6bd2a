"""Readers of bronze deliveries: typed files, batch folders, messages and JDBC tables."""
