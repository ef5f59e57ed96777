"""Operators that compute employee payouts from raw shifts and daily tips."""
