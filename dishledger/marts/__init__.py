"""Data marts for courier payouts and restaurant settlements."""
