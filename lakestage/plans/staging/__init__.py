"""Load structured files into staging tables and audit the loads."""
