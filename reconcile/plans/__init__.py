"""Reconciliation jobs over the e-mail send feeds."""
