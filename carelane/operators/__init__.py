"""Generic DataFrame operators, independent of the clinical domain."""
