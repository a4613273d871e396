"""Structured Streaming versions of the ledger, card state and feed monitoring jobs."""
