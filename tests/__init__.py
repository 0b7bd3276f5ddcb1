"""Tests of the ledger jobs."""
