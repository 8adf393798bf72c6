"""The daily channel report and the analyses built on it."""
