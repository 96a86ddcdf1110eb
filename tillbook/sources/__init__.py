"""Readers and writers: the delivered tables, the ledger, notes snapshots and exports."""
