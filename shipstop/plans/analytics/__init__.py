"""Summary reports on conflicts, backlog and cancellations."""
