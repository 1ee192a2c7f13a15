"""Restartable batch jobs that take storage locations and write tables."""
