"""Composable scalar helpers that take and return SQL expression strings."""
