"""Jobs that move data through the warehouse layers, and the reports on them."""
