"""Ad hoc queries against the warehouse report and the shop's tables."""
