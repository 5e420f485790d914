"""Reading the marketplace tables and publishing report files."""
