"""Jobs that process the change data capture (CDC) feed of the shop's order table."""
