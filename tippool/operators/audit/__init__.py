"""Detect early clock-outs, create audit snapshots and query the audit log."""
