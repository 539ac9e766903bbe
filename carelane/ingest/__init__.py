"""Load extracts and workbooks into staging, and audit the inputs and results of each load."""
