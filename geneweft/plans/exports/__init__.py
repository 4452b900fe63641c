"""Export nested dumps as flat tables for loading into a column store or spreadsheet."""
