"""Reports on payouts and hours, for staff, payroll and management."""
