"""Graph jobs over transitively connected orders and product codes."""
