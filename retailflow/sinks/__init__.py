"""Writers: tables, the raw archive, the message topic."""
