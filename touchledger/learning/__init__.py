"""Statistical models fitted to sessions, spend and orders."""
