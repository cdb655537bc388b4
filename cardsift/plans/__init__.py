"""Restartable batch jobs that move data from one storage layer to the next."""
