"""Exact statistics on matches, teams, players and positions."""
