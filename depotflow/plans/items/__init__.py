"""Items and their scans: current state, history, journeys, volumes and live views."""
