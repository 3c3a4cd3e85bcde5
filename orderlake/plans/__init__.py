"""Restartable batch jobs that load and maintain warehouse tables."""
