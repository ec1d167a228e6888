"""Table writers, the load ledger and the refresh workflows."""
