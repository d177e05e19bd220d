"""Find order lines that are still open in the warehouse after the shop has cancelled the order."""
