"""Readers: stored tables, tenant documents, the landing store and the ledger."""
