"""Jobs that compose operators into the results users ask for."""
