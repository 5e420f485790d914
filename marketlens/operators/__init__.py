"""Generic DataFrame operators the analyses are built from."""
