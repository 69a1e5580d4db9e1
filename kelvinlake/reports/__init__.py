"""Reports on alarms, limits and the fleet."""
