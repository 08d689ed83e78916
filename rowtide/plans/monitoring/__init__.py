"""Jobs that monitor change data capture (CDC): delivery, volume and transactions."""
