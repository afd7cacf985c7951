"""Readers: sales exports, feedback files, topics, archives and JDBC queries."""
