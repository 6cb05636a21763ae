"""Monitoring reports on published scores and their subsequent labels."""
