"""Jobs that build and maintain the warehouse. Each is safe to rerun after an interruption."""
