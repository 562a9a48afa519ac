"""Column expressions: calendar months, plan text normalization and sheet time parsing."""
