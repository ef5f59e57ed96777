"""Operators that detect data quality issues before or shortly after payout."""
