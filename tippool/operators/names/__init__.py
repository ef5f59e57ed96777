"""Resolve name variants, which split an employee's hours because names are the only identifier."""
