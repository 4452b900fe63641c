"""Generic DataFrame operators, parameterized by column name, with no biology-specific logic."""
