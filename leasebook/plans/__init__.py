"""Composite runs built from the ledger jobs: the monthly workbench and the month close."""
