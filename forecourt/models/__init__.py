"""Models trained on listings: pricing, vehicle condition, listing volume and dealer peer sets."""
